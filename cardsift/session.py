"""Spark session setup and shared scratch storage that survives executor loss."""

from __future__ import annotations

import io
import os
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.files import Folder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which codegen can exceed in jobs with many signals.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One triage batch uses several hundred generated classes; by default Spark caches 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each stream gets its own class loader and starts with a cold codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Cap file listing tasks; a file stream otherwise launches one task per new file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording the Python call site of every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Device registry state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode stages are small, so fixed overhead dominates: GC threads, zeroing 64 MB memory pages,
# one file per shuffle partition, and rendering plan descriptions for the disabled Spark UI.
SINGLE_MACHINE_DEFAULTS = {
    "spark.driver.memory": "4g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.sql.ui.explainMode": "simple",
}

PARQUET_CODEC = "zstd"

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_scan_split_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library's results do not depend on them."""
    defaults = SESSION_DEFAULTS | (
        SINGLE_MACHINE_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("cardsift").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsift-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/cardsift/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the URI of a new scratch directory and delete it on exit."""
    folder = Folder(spark, new_scratch_path(spark, label))
    folder.create()
    try:
        yield folder.uri
    finally:
        folder.file_system.delete(folder.path, True)


def materialize(
    rows: DataFrame, scratch_dir: str | None = None, **options: int
) -> DataFrame:
    """Write ``rows`` to shared Parquet and read them back, truncating lineage and giving the planner accurate sizes.

    Files go under ``scratch_dir`` (from ``temporary_folder``), or else to a new directory deleted on application exit.
    Any ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = Folder(
        spark,
        (
            f"{scratch_dir}/{uuid.uuid4().hex}"
            if scratch_dir
            else new_scratch_path(spark, "stage")
        ),
    )
    rows.write.options(**options).parquet(folder.uri, compression=PARQUET_CODEC)
    if not scratch_dir:
        folder.file_system.deleteOnExit(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python tasks can import it on executors where it is not installed."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    zip_name = f"cardsift-{uuid.uuid4().hex}.zip"
    folder.touch(zip_name, zip_buffer.getvalue())
    folder.file_system.deleteOnExit(folder.path)
    spark.sparkContext.addPyFile(f"{folder.path.toUri().toString()}/{zip_name}")
    _shipped_contexts.add(spark.sparkContext)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def split_scans(spark: SparkSession, parts: int) -> Iterator[None]:
    """Temporarily split large table scans into at least ``parts`` partitions, as far as row groups allow.

    The setting is session-wide, so a lock serializes callers and prevents one thread from restoring another's value.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    with _scan_split_lock:
        current_min = spark.conf.get(conf_key, None) or spark.conf.get(
            "spark.sql.leafNodeDefaultParallelism", None
        )
        with configured(
            spark,
            {
                conf_key: str(
                    max(
                        parts, int(current_min or spark.sparkContext.defaultParallelism)
                    )
                )
            },
        ):
            yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
