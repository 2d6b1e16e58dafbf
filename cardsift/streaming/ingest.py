"""Streaming ingestion of files from the landing area."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsift.session import run_concurrently
from cardsift.sources.landing import LandingArea
from cardsift.sources.loader import FeedLoader
from cardsift.streaming.runner import CATCH_UP, EVERY_MINUTE, start


def start_ingest(
    landing: LandingArea,
    loader: FeedLoader,
    interval: str | None = EVERY_MINUTE,
    after_batch: Callable[[], object] = lambda: None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Watch a feed's directory and load each path once. Files missed by the stream are added to its next batch."""

    def load_batch(files: DataFrame, batch_id: int) -> None:
        loader.load(
            landing,
            files.union(landing.overlooked(loader.feed)),
            uploads_batch=batch_id,
        )
        after_batch()

    return start(
        landing.watch(loader.feed, max_bytes), load_batch, loader.checkpoint, interval
    )


def ingest_available_files(
    landing: LandingArea, loaders: Iterable[FeedLoader], max_bytes: int | None = None
) -> None:
    """Load all unprocessed files for each feed, then stop."""

    def ingest_feed(loader: FeedLoader) -> None:
        batch_processed = Event()
        start_ingest(
            landing, loader, CATCH_UP, batch_processed.set, max_bytes
        ).awaitTermination()
        if not batch_processed.is_set():
            loader.sweep(landing)

    run_concurrently(
        landing.spark, *(partial(ingest_feed, loader) for loader in loaders)
    )
