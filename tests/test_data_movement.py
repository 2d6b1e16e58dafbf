"""Tests for shuffle volume, join strategies and rows per task. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsift.detectors.payments import with_cardholder, with_merchant
from cardsift.operators.joins import apply_bloom_filter
from cardsift.operators.lookback import account_timeline
from cardsift.operators.seek import MAX_PROBED_KEYS, LookupKeys, hash_bucket
from cardsift.operators.timeline import (
    MIN_SLICE_ROWS_SETTING,
    TASK_ROWS_SETTING,
    Measure,
    RunningAggregate,
    Timeline,
)
from cardsift.operators.versions import latest_per_mostly_unique_key
from cardsift.plans.detection import geo_anomaly_signals
from cardsift.session import configured, materialize
from cardsift.sources.schemas import CARDHOLDERS, MERCHANTS, TRANSACTIONS
from cardsift.streaming.monitors import BustOutMonitor
from cardsift.triage.enrichment import RECORD_FEEDS, Records, enrich
from cardsift.triage.features import FEATURE_ROW_SCHEMA, derive_features
from tests.support.frames import (
    assert_same_rows,
    cardholder,
    create_df,
    merchant,
    get_query_plan,
    transaction,
)
from tests.support.metering import records_read

NUM_ROWS = 4000

# The generated ip_address is long and high-entropy, so it dominates the row size with or without compression.
SINGLE_SHUFFLE_BYTES = NUM_ROWS * 1024


@pytest.fixture(scope="module")
def payments(spark):
    """Generate one payment per hour, assigned round-robin to customers C0 through C199."""
    row_id = F.col("id")
    overrides = {
        "transaction_id": F.format_string("T%d", row_id),
        "customer_id": F.format_string("C%d", row_id % 200),
        "transaction_ts": F.expr("timestampadd(HOUR, id, transaction_ts)"),
        "ip_address": F.concat(
            *(F.sha2(F.format_string(f"{part} %d", row_id), 512) for part in range(8))
        ),
        "load_seq": row_id,
    }
    template = create_df(spark, TRANSACTIONS.schema, [transaction("T")])
    return materialize(
        spark.range(NUM_ROWS, numPartitions=2)
        .join(F.broadcast(template))
        .withColumns(overrides)
        .drop("id")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(spark.range(100_000), spark.range(0, 100_000, 10))
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count_if(F.col("id") % 10 > 0)
    ).first()
    assert true_positives == 10_000 and false_positives < 100


def test_rows_per_window_task_are_bounded(spark, tmp_path):
    df = spark.range(20_000).select(
        F.format_string("K%d", F.col("id") % 5000).alias("key"), "id"
    )
    with configured(spark, {TASK_ROWS_SETTING: "500"}), records_read(
        spark, tmp_path / "log"
    ) as metrics:
        timeline = Timeline("key", F.col("id"), {"id": "bigint"}).fit(df)
        running_counts = timeline.measure(
            df, {"place": Measure((RunningAggregate(F.sum, F.lit(1), 0),))}
        )
        assert running_counts.agg(F.sum("place")).first()[0] == 5000 * (1 + 2 + 3 + 4)
    assert metrics.largest_task < 1000


@pytest.fixture(scope="module")
def records(spark, payments):
    cardholders = create_df(
        spark, CARDHOLDERS.schema, [cardholder(f"C{n}") for n in range(200)]
    )
    return Records(
        payments,
        materialize(cardholders),
        materialize(create_df(spark, MERCHANTS.schema, [merchant()])),
    )


@pytest.fixture
def no_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark


def test_profile_joins_use_shuffled_hash_join(no_broadcasts, records):
    plan = get_query_plan(
        with_merchant(
            with_cardholder(records.transactions, records.cardholders),
            records.merchants,
        )
    )
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_enrichment_plan_has_no_sort(no_broadcasts, records):
    enriched_df = enrich(records)
    assert "Sort" not in get_query_plan(enriched_df)
    assert enriched_df.count() == NUM_ROWS


def test_skewed_and_unskewed_accounts_share_merchant_shuffle(
    no_broadcasts, records, tmp_path
):
    skewed_key = F.when(F.col("load_seq") % 4 == 0, "C0").otherwise(
        F.col("customer_id")
    )
    skewed = records._replace(
        transactions=materialize(
            records.transactions.withColumn("customer_id", skewed_key)
        )
    )
    with configured(no_broadcasts, {MIN_SLICE_ROWS_SETTING: "500"}):
        assert account_timeline().fit(skewed.transactions).busy_keys == ("C0",)
        with records_read(no_broadcasts, tmp_path / "log") as metrics:
            features = materialize(derive_features(skewed).select(*FEATURE_ROW_SCHEMA))
    assert metrics.shuffled_bytes < 2.5 * SINGLE_SHUFFLE_BYTES
    assert_same_rows(features, derive_features(skewed).select(*FEATURE_ROW_SCHEMA))


def test_bust_out_monitor_avoids_redundant_deduplication(spark, payments, tmp_path):
    long_id_payments = materialize(
        payments.withColumn("transaction_id", F.col("ip_address"))
    )
    monitor = BustOutMonitor(spark, str(tmp_path / "alerts"))
    with records_read(spark, tmp_path / "log") as metrics:
        monitor.apply(long_id_payments, 0)
    assert metrics.shuffled_bytes < 2.7 * SINGLE_SHUFFLE_BYTES


def test_lookup_detects_exceeded_key_limit_without_shuffle(spark, tmp_path):
    df = spark.range(10).withColumn("slot_id", hash_bucket(["id"]))
    with records_read(spark, tmp_path / "log") as metrics:
        assert LookupKeys(spark.range(2 * MAX_PROBED_KEYS)).narrow(df) is df
    assert metrics.shuffled_records == 0


def test_lookup_finds_key_after_many_duplicates_of_another(spark):
    df = spark.range(10).withColumn("slot_id", hash_bucket(["id"]))
    keys = spark.range(MAX_PROBED_KEYS + 1).select(
        F.floor(F.col("id") / MAX_PROBED_KEYS).alias("id")
    )
    assert sorted(row.id for row in LookupKeys(keys).narrow(df).collect()) == [0, 1]


def test_latest_per_key_shuffles_only_rows_with_duplicate_keys(
    spark, payments, tmp_path
):
    corrections = payments.where("load_seq % 100 = 0").withColumn(
        "load_seq", F.col("load_seq") + NUM_ROWS
    )
    input_df = payments.union(corrections).union(payments.where("load_seq < 10"))
    with records_read(spark, tmp_path / "log") as metrics:
        latest_df = materialize(
            latest_per_mostly_unique_key(input_df, "transaction_id")
        )
    assert metrics.shuffled_bytes < 0.1 * SINGLE_SHUFFLE_BYTES
    assert_same_rows(latest_df, payments.where("load_seq % 100 > 0").union(corrections))


def test_sliced_geo_signals_shuffle_only_required_columns(sliced, records, tmp_path):
    skewed = records._replace(
        transactions=records.transactions.withColumn("customer_id", F.lit("C0"))
    )
    for feed, df in zip(RECORD_FEEDS, skewed):
        df.write.parquet(str(tmp_path / f"{feed.table}.parquet"))
    with records_read(sliced, tmp_path / "log") as metrics:
        geo_anomaly_signals(sliced, str(tmp_path)).collect()
    assert metrics.shuffled_bytes < 0.5 * SINGLE_SHUFFLE_BYTES
