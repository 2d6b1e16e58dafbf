"""Jobs that restore the ``landing_files`` upload archive to a landing directory and ingest it."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.time import timestamp_lit
from cardsift.plans.calendar import INGEST_STOP
from cardsift.session import new_scratch_path
from cardsift.sources.inputs import Inputs
from cardsift.sources.landing import LandingArea, inventory, top_folder
from cardsift.sources.loader import FeedLoader
from cardsift.sources.schemas import (
    CARDHOLDERS,
    FEEDS,
    FRAUD_CASES,
    MERCHANTS,
    TRANSACTIONS,
    Feed,
)
from cardsift.streaming.ingest import ingest_available_files
from cardsift.streaming.triage import triage_uploads
from cardsift.triage.rules import VERDICT_SCHEMA
from cardsift.triage.warehouse import Warehouse


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every uploaded file with its folder, size and upload time."""
    return inventory(Inputs(spark, data_dir).landing_files)


def load_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded authorizations into a typed table, quarantining invalid records."""
    return _load_accepted_rows(spark, data_dir, output, TRANSACTIONS)


def load_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded customer profiles into a typed table, quarantining invalid records."""
    return _load_accepted_rows(spark, data_dir, output, CARDHOLDERS)


def load_merchants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded merchant profiles into a typed table, quarantining invalid records."""
    return _load_accepted_rows(spark, data_dir, output, MERCHANTS)


def load_fraud_cases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded closed cases into a typed table, quarantining invalid records."""
    return _load_accepted_rows(spark, data_dir, output, FRAUD_CASES)


def load_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the transaction feed's per-file load history for the hour ending at the latest upload."""
    latest_upload_time = (
        Inputs(spark, data_dir).landing_files.select(F.max("modified_at")).scalar()
    )
    (loader,) = _load_feeds(spark, data_dir, output, TRANSACTIONS)
    return loader.recent_loads(latest_upload_time)


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all four feeds and return each rejected record with its source location, raw text and rejection reason."""
    loaders = _load_feeds(spark, data_dir, output, *FEEDS)
    return reduce(DataFrame.union, (loader.rejects.read() for loader in loaders))


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: datetime = INGEST_STOP,
) -> DataFrame:
    """Stream all four feeds across a stop and two restarts, and return loaded and rejected row counts per file."""
    output = output or new_scratch_path(spark, "ingest")
    loaders = [FeedLoader(spark, output, feed) for feed in FEEDS]
    uploads_df = Inputs(spark, data_dir).landing_files
    is_before_stop = F.col("modified_at") < timestamp_lit(stop_at)
    landing = LandingArea(spark, f"{output}/landing")
    for upload_filter in (is_before_stop, ~is_before_stop):
        landing.restore(uploads_df.where(upload_filter), FEEDS)
        ingest_available_files(landing, loaders)
    ingest_available_files(landing, loaders)
    history_df = reduce(DataFrame.union, (loader.history.read() for loader in loaders))
    return history_df.select(
        "file_path", top_folder().alias("feed"), "rows_loaded", "rows_rejected"
    )


def triage_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the warehouse from the loaded tables, process the uploads end to end, and return decisions with change status."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    warehouse.import_history(inputs)
    warehouse.refresh()
    queue = warehouse.desk.queue
    decisions_table = warehouse.desk.outcomes.decisions
    version_before_uploads = queue.feed.version

    landing = LandingArea(spark, f"{warehouse.folder}/landing")
    landing.restore(inputs.landing_files, FEEDS)
    triage_uploads(spark, landing.uri, warehouse.folder)

    origin_by_merge_action = {
        "INSERTED": "NEW",
        "UPDATED": "REJUDGED",
        "UNCHANGED": "KEPT",
    }
    decisions_df = decisions_table.read().join(
        queue.compared_with(version_before_uploads), "transaction_id"
    )
    origin = F.col("merge_action").alias("origin")
    return decisions_df.select(
        "transaction_id", "amount_usd", *VERDICT_SCHEMA, origin
    ).replace(origin_by_merge_action, subset="origin")


def _load_feeds(
    spark: SparkSession, data_dir: str, output: str | None, *feeds: Feed
) -> list[FeedLoader]:
    output = output or new_scratch_path(spark, "load")
    landing = LandingArea(spark, f"{output}/landing")
    loaders = [FeedLoader(spark, output, feed) for feed in feeds]
    landing.restore(Inputs(spark, data_dir).landing_files, feeds)
    ingest_available_files(landing, loaders)
    return loaders


def _load_accepted_rows(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed
) -> DataFrame:
    (loader,) = _load_feeds(spark, data_dir, output, feed)
    return loader.rows.read().select(*feed.columns, "file_path")
