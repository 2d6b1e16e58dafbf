"""Check that per-task memory does not grow with table size. All test data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cardsift.detectors.card_testing import build_work_orders
from cardsift.detectors.payments import Payments, get_current_payments
from cardsift.investigation.agent import gather_evidence
from cardsift.operators.timeline import (
    MIN_SLICE_ROWS_SETTING,
    TASK_ROWS_SETTING,
    Measure,
    RunningAggregate,
    Timeline,
)
from cardsift.plans.triage import enriched_preview
from cardsift.session import configured, materialize
from cardsift.sources.inputs import Inputs
from cardsift.triage.enrichment import Records
from cardsift.triage.queue import build_queue
from tests.support.frames import assert_same_rows, get_query_plan, collect_rows
from tests.support.metering import records_read

NUM_ROWS = 600_000
ROWS_PER_TASK = 30_000


@pytest.fixture
def small_tasks(spark):
    """Yield a session configured to treat ``NUM_ROWS`` rows as a large table."""
    settings = {
        TASK_ROWS_SETTING: str(ROWS_PER_TASK),
        MIN_SLICE_ROWS_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield spark


def test_hot_key_is_repartitioned_before_aggregation(small_tasks):
    df = materialize(
        small_tasks.range(NUM_ROWS, numPartitions=1).selectExpr(
            "'K' AS key", "id", "id % 50000 AS shop"
        )
    )
    timeline = Timeline("key", F.col("id"), {"id": "bigint"}).fit(df)
    counts_df = timeline.measure(
        df, {"visit": Measure((RunningAggregate(F.sum, F.lit(1), 0, by=("shop",)),))}
    )
    assert counts_df.agg(F.sum("visit")).first()[0] == 50_000 * sum(
        range(NUM_ROWS // 50_000 + 1)
    )
    assert "REPARTITION_BY_NUM" in get_query_plan(counts_df).partition("Expand")[2]


@pytest.fixture
def transactions(spark):
    """Return a single-partition DataFrame whose last 1,000 rows are corrections to the first 1,000."""
    return spark.range(NUM_ROWS + 1000, numPartitions=1).selectExpr(
        f"concat('T', id % {NUM_ROWS}) AS transaction_id",
        "concat('C', id % 5000) AS customer_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS transaction_ts",
        "id AS load_seq",
    )


def assert_corrections_applied(payments):
    assert payments.rows.agg(
        F.count("*"), F.min("load_seq"), F.max("load_seq")
    ).first() == (NUM_ROWS, 1000, NUM_ROWS + 999)


def test_duplicate_id_detection_bounds_rows_per_task(
    small_tasks, transactions, tmp_path
):
    payments = Payments.of(transactions, are_wide=True)
    with records_read(small_tasks, tmp_path / "log") as metrics:
        assert_corrections_applied(payments)
    assert 0 < metrics.largest_task < 1.5 * ROWS_PER_TASK


def test_preview_uses_top_k_instead_of_full_sort(small_tasks, awkward_dir):
    plan = get_query_plan(enriched_preview(small_tasks, awkward_dir))
    assert "TakeOrderedAndProject(limit=20" in plan and "Sort" not in plan


def test_deduplication_bounds_rows_sorted_per_task(small_tasks, transactions, tmp_path):
    payments = Payments.of(transactions)
    with records_read(small_tasks, tmp_path / "log") as metrics:
        assert_corrections_applied(payments)
    assert 0 < metrics.largest_task < 1.5 * ROWS_PER_TASK


@pytest.fixture
def full_scans(small_tasks):
    """Let scan partitions reach Spark's size limit, as on large data, instead of splitting them to use every core."""
    with configured(small_tasks, {"spark.sql.files.minPartitionNum": "1"}):
        yield small_tasks


def test_windows_over_stored_history_bound_shuffle_writes_per_task(
    full_scans, tmp_path
):
    df = full_scans.range(NUM_ROWS, numPartitions=1).selectExpr(
        "IF(id % 2 = 0, 'busy', string(id)) AS key", "id"
    )
    timeline = Timeline("key", F.col("id"), {"id": "bigint"}).fit(df)
    counts_df = timeline.measure(
        timeline.settle(df), {"visit": Measure((RunningAggregate(F.sum, F.lit(1), 0),))}
    )
    with records_read(full_scans, tmp_path / "log") as metrics:
        assert counts_df.agg(F.sum("visit")).first()[0] == NUM_ROWS // 2 + sum(
            range(NUM_ROWS // 2 + 1)
        )
    assert 0 < metrics.largest_sender <= 4 * ROWS_PER_TASK


def test_build_work_orders_bounds_shuffle_writes_per_task(
    full_scans, transactions, tmp_path
):
    """Spark assigns files to tasks by size, so minimize the open cost to weight each file by its actual bytes."""
    charge_columns = {
        "amount_usd": F.lit(100).cast("decimal(14,2)"),
        "authorization_status": F.lit("APPROVED"),
    }
    transactions.withColumns(charge_columns).write.option(
        "maxRecordsPerFile", ROWS_PER_TASK // 3
    ).parquet(str(tmp_path / "in"))
    with configured(full_scans, {"spark.sql.files.openCostInBytes": "1"}):
        payments = Payments.of(full_scans.read.parquet(str(tmp_path / "in")))
        with records_read(full_scans, tmp_path / "log") as metrics:
            assert build_work_orders(payments).count() == 0
    assert 0 < metrics.largest_sender <= 4 * ROWS_PER_TASK
    assert full_scans.conf.get("spark.sql.files.minPartitionNum") == "1"


def use_large_table_config(transactions_df):
    settings = {
        TASK_ROWS_SETTING: str(transactions_df.count() // 10),
        MIN_SLICE_ROWS_SETTING: "1",
    }
    return configured(transactions_df.sparkSession, settings)


def test_large_table_config_produces_same_current_payments(spark, awkward_dir):
    transactions_df = Inputs(spark, awkward_dir).card_transactions
    with use_large_table_config(transactions_df):
        payments = Payments.of(transactions_df)
        assert payments.timeline.tasks and payments.timeline.cuts
        assert_same_rows(payments.rows, get_current_payments(transactions_df))


def test_large_table_config_produces_same_work_orders(spark, awkward_dir):
    transactions_df = Inputs(spark, awkward_dir).card_transactions
    expected = collect_rows(build_work_orders(Payments.of(transactions_df)))
    assert expected
    with use_large_table_config(transactions_df):
        assert_same_rows(build_work_orders(Payments.of(transactions_df)), expected)


def test_evidence_avoids_sort_merge_joins_for_queue_flag_and_merchant_lookup(
    small_tasks, awkward_dir
):
    inputs = Inputs(small_tasks, awkward_dir)
    queue_df = materialize(build_queue(Records.of(inputs)))
    assert "SortMergeJoin" not in get_query_plan(
        Payments.of(inputs.card_transactions).marking(queue_df).rows
    )
    assert not re.search(
        r"SortMergeJoin \[merchant_id#\d+, hash",
        get_query_plan(gather_evidence(queue_df, inputs)),
    )
