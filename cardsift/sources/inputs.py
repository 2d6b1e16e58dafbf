"""Input table readers. Each table is one Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.time import timestamp_lit
from cardsift.sources.schemas import INPUT_SCHEMAS, to_ddl


class Inputs:
    """Exposes each table in ``schemas.INPUT_SCHEMAS`` as an attribute, such as ``inputs.merchants``.

    Set ``loaded_before`` for a point-in-time read of tables that have a ``loaded_at`` column.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, loaded_before: datetime | None = None
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._loaded_before = loaded_before
        self._replaced: dict[str, DataFrame] = {}

    def replacing(self, **overrides: DataFrame) -> Inputs:
        """Return a copy with the named tables overridden by the given DataFrames."""
        inputs = Inputs(self._spark, self._data_dir, self._loaded_before)
        inputs._replaced = self._replaced | overrides
        return inputs

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name in self._replaced:
            return self._replaced[table_name].select(*INPUT_SCHEMAS[table_name])
        schema = INPUT_SCHEMAS[table_name]
        df = self._spark.read.schema(to_ddl(schema)).parquet(
            f"{self._data_dir}/{table_name}.parquet"
        )
        if self._loaded_before and "loaded_at" in schema:
            return df.where(F.col("loaded_at") < timestamp_lit(self._loaded_before))
        return df

    def __getattr__(self, table_name: str) -> DataFrame:
        if table_name not in INPUT_SCHEMAS:
            raise AttributeError(table_name)
        return self[table_name]
