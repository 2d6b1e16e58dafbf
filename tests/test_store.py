"""Check that stored tables tolerate retries and failures, and that scratch space always uses shared storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cardsift.operators.seek import LookupKeys
from cardsift.session import new_scratch_path, temporary_folder
from cardsift.sources.store import KeyedTable, Outbox, Table
from tests.support.frames import collect_column_by_key, create_df
from tests.support.metering import records_read

SCHEMA = {"key": "string", "value": "int"}


def create_key_value_df(spark, **values):
    return create_df(
        spark, SCHEMA, [{"key": key, "value": value} for key, value in values.items()]
    )


def collect_key_values(df):
    return collect_column_by_key(df, "value", "key")


def test_batch_append_is_idempotent_across_restarts(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA).append(create_key_value_df(spark, a=1), batch=0)
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(create_key_value_df(spark, a=1), batch=0)
    table.append(create_key_value_df(spark, b=2), batch=1)
    assert collect_key_values(table.read()) == {"a": 1, "b": 2}
    assert collect_key_values(table.read(version=1)) == {"a": 1}
    assert collect_key_values(table.appended(after=1)) == {"b": 2}


def test_append_raises_when_batch_id_resets(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(create_key_value_df(spark, a=1), batch=5)
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        table.append(create_key_value_df(spark, b=2), batch=0)


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(create_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            spark.range(4).select(
                F.lit("b").alias("key"), F.raise_error("lost executor").alias("value")
            )
        )
    assert collect_key_values(table.read()) == {"a": 1}


def test_clear_does_not_delete_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(create_key_value_df(spark, a=1), batch=4)
    snapshot_df = table.read()
    files_before = set(tmp_path.rglob("*"))
    table.clear()
    assert table.read().isEmpty()
    assert table.progress("batch") == 4
    assert collect_key_values(snapshot_df) == {"a": 1}
    assert files_before <= set(tmp_path.rglob("*"))


def test_concurrent_write_conflict_is_detected(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA).append(create_key_value_df(spark, a=1))
    (tmp_path / "_commits" / "0000000001~append~1-other~").touch()
    with pytest.raises(RuntimeError, match="two jobs"):
        Table(spark, str(tmp_path), SCHEMA).read()


def test_upsert_updates_and_deletes_persist_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    table.upsert(create_key_value_df(spark, a=1, b=2, c=3))
    table.upsert(
        create_key_value_df(spark, b=None, d=4),
        in_place_of=create_key_value_df(spark, b=0, c=0),
    )
    assert collect_key_values(table.read()) == {"a": 1, "b": None, "d": 4}
    table.compact()
    assert len(table.paths()) == 1
    assert collect_key_values(table.read()) == {"a": 1, "b": None, "d": 4}


def test_outbox_keeps_first_request_per_key(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path), SCHEMA, "key")
    outbox.post(create_key_value_df(spark, a=1))
    outbox.post(create_key_value_df(spark, a=9, b=2))
    assert collect_key_values(outbox.read()) == {"a": 1, "b": 2}


def test_temporary_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with temporary_folder(spark, "test") as uri:
        scratch_dir = Path(urlparse(uri).path)
        assert scratch_dir.is_dir()
        assert scratch_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")


def test_auto_compaction_bounds_folder_count_and_preserves_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardsift.sources.store.MARKERS_PER_FOLDER", 20)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    max_folders = 0
    for version in range(1, 71):
        table.upsert(
            spark.range(1, numPartitions=1).selectExpr(
                f"'k{version % 3}' AS key", f"{version} AS value"
            )
        )
        max_folders = max(max_folders, len(table.paths()))

    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    assert (max_folders, len(reopened.paths())) == (15, 8)
    assert collect_key_values(reopened.read()) == {"k0": 69, "k1": 70, "k2": 68}
    assert collect_key_values(reopened.read(version=30)) == {
        "k0": 30,
        "k1": 28,
        "k2": 29,
    }
    assert collect_column_by_key(
        reopened.appended(5, 60), "table_version", "value"
    ) == {n: n for n in range(6, 61)}


def test_indexed_lookup_avoids_full_table_scan(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, indexes=[["key"]])
    table.append(
        spark.range(1_000_000).selectExpr(
            "concat('k', id % 2000) AS key", "id AS value"
        )
    )
    for num_keys, max_records_read in ((1, 20_000), (12, 250_000)):
        lookup_keys = LookupKeys(
            spark.range(num_keys).selectExpr("concat('k', id) AS key")
        )
        with records_read(spark, tmp_path / f"log{num_keys}") as metrics:
            assert table.holding(lookup_keys).count() == 500 * num_keys
        assert metrics.records < max_records_read
