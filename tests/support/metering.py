"""Collect Spark input and shuffle metrics from an event log scoped to a ``with`` block."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def records_read(spark: SparkSession, folder: Path) -> Iterator[SimpleNamespace]:
    """Yield a namespace that is populated with task metrics when the block exits.

    ``records`` (input records read), ``shuffled_records`` and ``shuffled_bytes`` are totals across all tasks.
    ``largest_task`` and ``largest_sender`` are the maximum shuffle records read and written by a task, respectively.
    """
    folder.mkdir()
    context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = SimpleNamespace()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    metrics.records = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics.shuffled_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    metrics.shuffled_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    metrics.largest_task = max(
        (task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
        default=0,
    )
    metrics.largest_sender = max(
        (task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
        default=0,
    )
