"""Volumes, losses and baselines across the whole card portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.functions.logic import null_to_unknown, sum_or_zero
from cardsift.functions.time import HOUR, micros_between, year_month
from cardsift.operators.ranking import exact_percentiles
from cardsift.operators.versions import latest_per_key

# 2**14 HyperLogLog registers give a standard error of 0.8%. Small sets use sparse mode and are nearly exact.
HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 5000


def summarize_daily_risk_bands(transactions: DataFrame) -> DataFrame:
    """Summarize volume per day and risk band, and count initial decisions that do not match the band."""
    score = F.col("risk_score")
    band = (
        F.when(score >= policy.DECLINE_SCORE, "DECLINE")
        .when(score >= policy.REVIEW_SCORE, "REVIEW")
        .when(score.isNotNull(), "APPROVE")
        .otherwise("UNSCORED")
    )
    band_totals = (
        latest_per_key(transactions, "transaction_id")
        .groupBy(F.col("transaction_ts").cast("date").alias("day"), band.alias("band"))
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("amount_usd").alias("total_usd"),
            F.count_if(~F.col("initial_decision").eqNullSafe(band)).alias(
                "off_band_count"
            ),
        )
    )
    return band_totals.select(
        null_to_unknown(F.col("day").cast("string")).alias("txn_date"),
        "band",
        "txn_count",
        "total_usd",
        (F.col("txn_count") / F.sum("txn_count").over(Window.partitionBy("day"))).alias(
            "day_share"
        ),
        "off_band_count",
    )


def summarize_losses_by_type(fraud_cases: DataFrame) -> DataFrame:
    """Summarize closed cases by fraud type: losses, write-offs and the exact median time to detection."""
    cases = latest_per_key(fraud_cases, "case_id").withColumn(
        "fraud_type", null_to_unknown("fraud_type")
    )
    totals = cases.groupBy("fraud_type").agg(
        F.count("*").alias("case_count"),
        sum_or_zero("total_loss_usd").alias("loss_usd"),
        sum_or_zero(
            F.when(F.col("resolution") == "WRITTEN_OFF", F.col("total_loss_usd"))
        ).alias("written_off_usd"),
        sum_or_zero("num_fraudulent_txns").alias("fraudulent_txns"),
    )
    detection_delay = micros_between("first_fraud_txn_ts", "detected_at_ts")
    medians = exact_percentiles(
        cases.where(detection_delay >= 0),
        "fraud_type",
        detection_delay,
        {"median": 0.5},
    )
    median_hours = medians.select(
        "fraud_type", (F.col("median") / HOUR).alias("median_detection_hours")
    )
    return totals.join(median_hours, "fraud_type", "left")


def estimate_merchant_reach(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers, devices and IP addresses per merchant, by month and overall (``ALL``).

    Many customers sharing few devices or IP addresses suggests card testing. Overall counts are computed by
    merging the monthly HyperLogLog sketches, so transactions are scanned only once.
    """
    distinct_columns = {
        "customer_count": F.col("customer_id"),
        "device_count": F.nullif("device_id", F.lit(policy.NO_DEVICE)),
        "ip_count": F.nullif("ip_address", F.lit(policy.NO_ADDRESS)),
    }

    def build_sketch(value: Column) -> Column:
        # The sketch ignores empty strings, so add a prefix to ensure they are counted.
        return F.hll_sketch_agg(F.concat(F.lit("="), value), HLL_LG_CONFIG_K)

    monthly_sketches = (
        transactions.dropna(subset=["merchant_id", "transaction_ts"])
        .groupBy(
            "merchant_id",
            F.trunc(F.col("transaction_ts").cast("date"), "month").alias("month"),
        )
        .agg(
            *(
                build_sketch(value).alias(name)
                for name, value in distinct_columns.items()
            )
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(year_month("month"), F.lit("ALL")))
        )
        .groupBy("merchant_id", "period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_columns
            )
        )
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate charge amount quantiles per merchant category, as baselines for high-value rules."""
    probabilities = {"p50_usd": 0.5, "p95_usd": 0.95, "p99_usd": 0.99}
    quantiles = F.percentile_approx(
        "amount_usd", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        latest_per_key(transactions, "transaction_id")
        .where(F.col("amount_usd") > 0)
        .groupBy(null_to_unknown("mcc_code").alias("mcc_code"))
        .agg(
            F.count("*").alias("txn_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
            F.max("amount_usd").alias("max_usd"),
        )
    )
