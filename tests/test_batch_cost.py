"""Verify that a small batch scans only a small fraction of the history, even for the highest-volume account."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardsift.sources.inputs import Inputs
from cardsift.sources.schemas import TRANSACTIONS
from cardsift.streaming.monitors import BustOutMonitor
from tests.support.frames import create_df, review
from tests.support.metering import records_read


@pytest.fixture(scope="module")
def history(spark, large_sample_dir):
    return Inputs(spark, large_sample_dir)


@pytest.fixture(scope="module")
def late_row(spark, history):
    hot_keys = history.card_transactions.select(
        *(F.mode(name).alias(name) for name in ("customer_id", "merchant_id"))
    )
    row = review(
        "late",
        transaction_ts=datetime(2025, 8, 1),
        load_seq=10**12,
        **hot_keys.first().asDict(),
    )
    return create_df(spark, TRANSACTIONS.schema | {"file_path": "string"}, [row])


def test_monitor_scans_small_fraction_of_history_for_late_row(
    spark, history, late_row, tmp_path
):
    monitor = BustOutMonitor(spark, str(tmp_path / "alerts"))
    monitor.apply(history.card_transactions, 0)
    with records_read(spark, tmp_path / "log") as metrics:
        monitor.apply(late_row, 1)
    assert metrics.records < 0.05 * history.card_transactions.count()
