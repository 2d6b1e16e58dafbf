"""Response validation and decision, latency and cost reports for the external review agent's run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.logic import null_to_unknown, sum_or_zero
from cardsift.functions.responses import validate_responses
from cardsift.functions.time import SECOND, micros_between
from cardsift.operators.joins import lookup
from cardsift.operators.versions import deduplicate, top_k_per_group
from cardsift.session import run_concurrently, materialize, temporary_folder
from cardsift.sources.schemas import Schema
from cardsift.sources.store import Outbox
from cardsift.triage.rules import effective_decision

RUN_KEY_SCHEMA: Schema = {"run_id": "bigint", "transaction_id": "string"}
PARSED_DECISION_SCHEMA: Schema = {
    "decision": "string",
    "confidence": "int",
    "pattern_matched": "string",
    "effective_decision": "string",
}
VALID_DECISION_SCHEMA = (
    RUN_KEY_SCHEMA
    | PARSED_DECISION_SCHEMA
    | {"justification": "string", "tools_used": "array<string>"}
)
FAILURE_SCHEMA = RUN_KEY_SCHEMA | {"error": "string", "response": "string"}


def validate_runs(agent_runs: DataFrame) -> DataFrame:
    """Deduplicate and validate runs, adding either an ``error`` or the parsed fields and ``effective_decision``."""
    validated_runs = validate_responses(deduplicate(agent_runs, "run_id")).select(
        *agent_runs.columns, "error", "decision.*"
    )
    return validated_runs.withColumn(
        "effective_decision", effective_decision(F.col("decision"), F.col("confidence"))
    )


def get_valid_runs(agent_runs: DataFrame) -> DataFrame:
    return validate_runs(agent_runs).where(F.col("error").isNull())


class ValidationLog:
    """Stores valid decisions in a typed table and logs validation failures with their raw responses."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.decisions = Outbox(
            spark, f"{folder}/valid_decisions", VALID_DECISION_SCHEMA, "run_id"
        )
        self.failures = Outbox(spark, f"{folder}/failures", FAILURE_SCHEMA, "run_id")

    def record(self, agent_runs: DataFrame) -> None:
        """Validate the runs and append any that are not already stored."""
        with temporary_folder(self._spark, "validation") as temp_dir:
            validated_runs = materialize(
                validate_runs(agent_runs).select(
                    *self.decisions.schema, "error", "response"
                ),
                temp_dir,
            )
            run_concurrently(
                self._spark,
                lambda: self.decisions.post(
                    validated_runs.where(F.col("error").isNull())
                ),
                lambda: self.failures.post(
                    validated_runs.where(F.col("error").isNotNull())
                ),
            )

    def read(self) -> DataFrame:
        all_runs = self.decisions.read().unionByName(
            self.failures.read(), allowMissingColumns=True
        )
        return all_runs.select(
            *RUN_KEY_SCHEMA,
            F.col("error").isNull().alias("is_valid"),
            "error",
            *PARSED_DECISION_SCHEMA,
        )


def compute_decision_distribution(agent_runs: DataFrame) -> DataFrame:
    """Compute the count and share of valid runs by decision, pattern, 10-point confidence bucket and tool."""
    confidence_bucket = F.least(
        F.col("confidence") - F.col("confidence") % 10, F.lit(90)
    )
    buckets = {
        "decision": F.array("decision"),
        "pattern": F.array("pattern_matched"),
        "confidence": F.array(confidence_bucket.cast("string")),
        "tool": F.col("tools_used"),
    }
    unpivoted = (
        get_valid_runs(agent_runs)
        .withColumns(buckets)
        .unpivot([], list(buckets), "metric", "buckets")
    )
    counts = materialize(
        unpivoted.select("metric", F.explode("buckets").alias("bucket"))
        .groupBy("metric", "bucket")
        .agg(F.count("*").alias("run_count"))
    )
    total_runs = (
        counts.where(F.col("metric") == "decision").select(F.sum("run_count")).scalar()
    )
    return counts.withColumn("share", F.col("run_count") / total_runs)


def get_slowest_runs(agent_runs: DataFrame, runs_per_model: int = 20) -> DataFrame:
    """Return the slowest finished runs per model, each with its slowest tool call."""
    finished_runs = deduplicate(
        agent_runs.where(F.col("finished_at").isNotNull()), "run_id"
    ).withColumns(
        {
            "model": null_to_unknown("model"),
            "duration": micros_between("started_at", "finished_at"),
        }
    )
    slowest_runs = top_k_per_group(
        finished_runs,
        "model",
        [F.desc("duration"), "run_id"],
        runs_per_model,
        rank="run_rank",
    )
    call_millis = F.col("tool_calls.millis")
    slowest_call = F.get(
        "tool_calls",
        (F.array_position(call_millis, F.array_max(call_millis)) - 1).cast("int"),
    )
    return slowest_runs.select(
        "model",
        "run_rank",
        *RUN_KEY_SCHEMA,
        (F.col("duration") / SECOND).alias("duration_seconds"),
        F.coalesce(F.array_size("tool_calls"), F.lit(0)).alias("call_count"),
        slowest_call["tool"].alias("slowest_tool"),
        slowest_call["millis"].alias("slowest_tool_millis"),
    )


def build_model_scorecard(agent_runs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each model's accuracy against analyst labels and cost per valid decision. Cost includes failed runs."""
    is_valid = F.col("error").isNull()

    def count_valid_where(condition: Column) -> Column:
        return F.count_if(is_valid & condition)

    labeled_count = count_valid_where(F.col("label").isNotNull())
    return (
        lookup(validate_runs(agent_runs), labels, "transaction_id")
        .groupBy(null_to_unknown("model").alias("model"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(is_valid).alias("valid_count"),
            labeled_count.alias("labeled_count"),
            F.try_divide(
                count_valid_where(F.col("effective_decision") == F.col("label")),
                labeled_count,
            ).alias("accuracy"),
            F.try_divide(
                sum_or_zero("cost_usd").cast("double"), F.count_if(is_valid)
            ).alias("cost_per_decision"),
        )
    )
