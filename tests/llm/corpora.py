"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "count",
    "digest",
    "kept",
    "score",
    "p",
    "lines",
    "group",
    "copies",
    "found",
    "_rank",
    "a.b",
)

_SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(rng: Random, num_words: int) -> str:
    syllables = ["ta", "ne", "ri", "lo", "mu", "ké", "sa", "vo", "ßi", "da", "pe", "gu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty, blank, special-character and very long text, plus a duplicate and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n",
        "É\0  😀\x0b<|endoftext|> ",
        random_text(Random(0), 40_000),
        "a row that comes twice",
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, "no id")]


def _table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = _SCHEMAS[table_name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array([column] * len(table), pa.string())
        )
    return table


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a multi-partition DataFrame for the given table, with extra columns to expose name collisions."""
    return spark.createDataFrame(_table(table_name, rows)).repartition(3)


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    for table_name in _SCHEMAS:
        pq.write_table(
            _table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in _SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
