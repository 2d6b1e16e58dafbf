"""Helpers for building small test tables and comparing results. All people and IDs in the tests are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardsift.plans.sql import build_statement
from cardsift.sources.schemas import INPUT_SCHEMAS, Schema, to_ddl
from cardsift.triage.enrichment import RECORD_FEEDS, Records

NOON = datetime(2025, 6, 2, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<tool: string, millis: int>>": pa.list_(
        pa.struct({"tool": pa.string(), "millis": pa.int32()})
    ),
}
_load_seq = count(1)


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def transaction(transaction_id: str, **changes: object) -> dict:
    """Build an approved domestic transaction with a higher ``load_seq`` than any previously built row."""
    row = {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "merchant_id": "M1",
        "amount_usd": "25.00",
        "currency": "USD",
        "transaction_ts": NOON,
        "channel": "ONLINE",
        "card_present": False,
        "device_id": "phone",
        "ip_address": "192.0.2.1",
        "ip_country": "US",
        "mcc_code": "5411",
        "authorization_status": "APPROVED",
        "risk_score": 10,
        "initial_decision": "APPROVE",
    }
    return _with_load_metadata(row | changes)


def review(transaction_id: str, **changes: object) -> dict:
    return transaction(
        transaction_id, **{"risk_score": 80, "initial_decision": "REVIEW"} | changes
    )


def cardholder(customer_id: str = "C1", **changes: object) -> dict:
    row = {
        "customer_id": customer_id,
        "full_name": "Test Person",
        "date_of_birth": date(1985, 1, 1),
        "home_city": "Testville",
        "home_country": "US",
        "account_open_date": date(2015, 1, 1),
        "avg_monthly_spend_usd": "100.00",
        "customer_tier": "GOLD",
    }
    return _with_load_metadata(row | changes)


def merchant(merchant_id: str = "M1", **changes: object) -> dict:
    row = {
        "merchant_id": merchant_id,
        "mcc_code": "5411",
        "country": "US",
        "registered_date": date(2010, 1, 1),
    }
    return _with_load_metadata(row | changes)


def fraud_case(case_id: str, **changes: object) -> dict:
    return _with_load_metadata({"case_id": case_id} | changes)


def _with_load_metadata(row: dict) -> dict:
    return {"loaded_at": NOON, "load_seq": next(_load_seq)} | row


def to_arrow(rows: Iterable[dict], schema: Schema) -> pa.Table:
    """Convert rows to an Arrow table. Missing columns become null, and decimals may be passed as strings."""
    rows, columns = list(rows), {}
    for name, data_type in schema.items():
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            type_args = map(
                int, data_type.removeprefix("decimal(").removesuffix(")").split(",")
            )
            columns[name] = pa.array(
                [None if v is None else Decimal(v) for v in values],
                pa.decimal128(*type_args),
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_df(
    spark: SparkSession, schema: str | Schema, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame using an explicit schema or the schema of the named input table."""
    columns = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, columns), to_ddl(columns))


def create_records(spark: SparkSession, *tables: Iterable[dict]) -> Records:
    """Create ``Records`` from transaction, cardholder and merchant rows, in that order."""
    return Records(
        *(
            create_df(spark, feed.table, rows)
            for feed, rows in zip(RECORD_FEEDS, tables)
        )
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column_by_key(
    df: DataFrame, column: str, key: str = "transaction_id"
) -> dict:
    rows = collect_rows(df.select(key, column))
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: row[column] for row in rows}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_expected_rows(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB and return its rows."""
    return run_sql(data_dir, build_statement(name))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, including duplicates, ignoring row order and float rounding error."""
    actual_rows, expected_rows = (
        sorted(collect_rows(x) if isinstance(x, DataFrame) else x, key=_order)
        for x in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert (
            not mismatches
        ), f"{mismatches} in {left} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(expected_rows)


def _order(row: dict) -> list:
    sort_values = [
        None if isinstance(value, float) else value for _, value in sorted(row.items())
    ]
    return [(value is None, value) for value in sort_values]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
