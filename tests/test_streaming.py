"""Check streaming monitors across micro-batches with late rows, corrections and replays."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from cardsift.sources.store import Table
from cardsift.streaming.monitors import BustOutMonitor, VelocityMonitor
from tests.support.frames import (
    at,
    cardholder,
    collect_column_by_key,
    create_df,
    merchant,
    transaction,
)


def test_late_row_triggers_alert_and_correction_retracts_it(spark, tmp_path):
    monitor = BustOutMonitor(spark, str(tmp_path))

    def apply_and_get_alerts(batch_id, *rows):
        monitor.apply(create_df(spark, "card_transactions", rows), batch_id)
        return collect_column_by_key(monitor.read(), "small_count")

    small_charges = [
        transaction(f"small {n}", transaction_ts=at(minutes=-n), amount_usd=1)
        for n in (1, 2, 30)
    ]
    assert (
        apply_and_get_alerts(
            0, transaction("large", amount_usd=500), *small_charges[:2]
        )
        == {}
    )
    assert apply_and_get_alerts(1, small_charges[2]) == {"large": 3}
    monitor.compact()
    assert (
        apply_and_get_alerts(
            2,
            transaction("small 1", customer_id="other", transaction_ts=at(days=9)),
            small_charges[0],
        )
        == {}
    )


def test_replayed_batches_and_duplicate_rows_are_not_double_counted(spark, tmp_path):
    monitor = VelocityMonitor(spark, str(tmp_path))
    burst_df = create_df(
        spark,
        "card_transactions",
        [transaction(f"T{n}", transaction_ts=at(minutes=5 * n)) for n in range(3)],
    )
    for batch_id in (0, 0, 1):
        monitor.apply(burst_df, batch_id)
    assert collect_column_by_key(monitor.read(), "txn_count", "window_start") == {
        at(): 3
    }
