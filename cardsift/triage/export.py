"""CSV export of all decisions, for people and systems that do not read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.policy import DECISION_KEYS
from cardsift.sources.store import Table
from cardsift.triage.rules import DECISION_STRUCT_TYPE

EXPORT_SCHEMA = {"TRANSACTION_ID": "string", "DECISION": "string"}

# Escape quotes by doubling them, allow multiline fields, and preserve whitespace and line endings within fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DecisionExport:
    def __init__(self, spark: SparkSession, path: str):
        self._snapshots = Table(spark, path, EXPORT_SCHEMA, "csv", **CSV_OPTIONS)

    def write(self, decisions_df: DataFrame) -> str:
        """Overwrite the export with one record per decision and return the CSV output directory."""
        decision_json = F.to_json(
            F.struct(*(F.col(f"decision.{key}") for key in sorted(DECISION_KEYS)))
        )
        self._snapshots.replace(
            decisions_df.select("transaction_id", decision_json).toDF(*EXPORT_SCHEMA)
        )
        return self._snapshots.paths()[0]

    def read(self) -> DataFrame:
        """Read the latest export and flatten the decision JSON into columns."""
        # The CSV reader parses empty fields as null. IDs are never null, so restore the empty string.
        transaction_id = F.coalesce("TRANSACTION_ID", F.lit("")).alias("transaction_id")
        parsed = F.from_json("DECISION", DECISION_STRUCT_TYPE).alias("parsed")
        return (
            self._snapshots.read()
            .select(transaction_id, parsed)
            .select("transaction_id", "parsed.*")
        )
