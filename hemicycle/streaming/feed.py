"""Streaming ingestion of the feed: Parquet files of deliveries that arrive in an inbox folder."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    width_bucket,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from hemicycle.sources.folders import Folder
from hemicycle.sources.tables import FEED_SCHEMA
from hemicycle.sources.workspace import cached, is_local
from hemicycle.streaming.forgetting import seconds

MAX_BATCH_BYTES = 64 * 2**30
BACKFILL_BATCHES = 3

# Each task writes a file per step, so small batches are coalesced to avoid small files.
_MIN_DELIVERIES_PER_TASK = 10_000

# Duplicates can arrive arbitrarily late, so no watermark can expire the IDs already seen. Use
# RocksDB to keep this unbounded state on disk instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeedJob(ABC):
    """A streaming job that stores its tables and its checkpoint in one folder.

    Micro-batches are numbered as steps from 1, and a job commits each step at most once. After a
    restart, Spark replays an unfinished batch with the same rows, so none are lost or duplicated.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def sift(self, deliveries: DataFrame) -> DataFrame:
        """Filter the stream to new records using keyed state. Deduplicates by default."""
        return deduplicate_deliveries(deliveries)

    @abstractmethod
    def process(self, batch: DataFrame, step: int) -> None:
        """Process a filtered micro-batch and write the results. Must be idempotent per step."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the last completed step."""

    def start(
        self, inbox: str, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Poll ``inbox`` every ``interval``. If unset, process the available files and stop."""
        reader = self.spark.readStream.schema(FEED_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if max_files:
            deliveries = reader.option("maxFilesPerTrigger", max_files).parquet(inbox)
        else:
            deliveries = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(
                inbox
            )
        writer = (
            self.sift(deliveries)
            .writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _default_settings(self.spark, self._settings()):
            return writer.start()

    def backfill(self, feed: DataFrame, n_batches: int = BACKFILL_BATCHES) -> DataFrame:
        """Replay stored deliveries in ``n_batches`` equal time buckets and return the result.

        Buckets use ``received_at`` if present, otherwise ``sent_at``. A load is identified by a
        hash of its delivery IDs: a repeated load is resumed or skipped, and a new one is appended.
        """
        backfill_dir = self.folder / "backfill"
        inbox = self.folder / "inbox"
        ts_seconds = seconds(
            "received_at" if "received_at" in feed.columns else "sent_at"
        )
        checksum = F.sum(xxhash64("delivery_id").cast("decimal(38,0)")).cast("string")
        load_hash = md5(concat_ws(":", count("*"), checksum))
        start, end, load_id = feed.agg(
            F.min(ts_seconds), F.max(ts_seconds) + 1, load_hash
        ).first()
        bucket = width_bucket(ts_seconds, lit(start), lit(end), n_batches)
        writer = feed.withColumn(
            "span", format_string("%06d", bucket)
        ).write.partitionBy("span")
        (backfill_dir / load_id).publish(writer.parquet)
        if inbox.exists():
            self.start(inbox.path).awaitTermination()
        for load_dir in backfill_dir.children():
            for partition_dir in load_dir.children():
                partition_dir.move_to(inbox / load_dir.name / partition_dir.name)
                self.start(inbox.path).awaitTermination()
        return self.result()

    def _settings(self) -> dict[str, str]:
        settings = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            # Streaming does not coalesce small partitions, and 200 is too many for one machine.
            n_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(n_cores)
        return settings

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as deliveries:
            # The count also forces Spark to commit its state when a replayed step reads nothing.
            n_tasks = 2 + deliveries.count() // _MIN_DELIVERIES_PER_TASK
            self.process(deliveries.coalesce(n_tasks), batch_id + 1)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``delivery_id``, no matter how often or late duplicates arrive."""

    def deduplicate_within_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["delivery_id"], return_index=True)[1])

    # Streaming dropDuplicates does no map-side deduplication. Without this pass, it would shuffle
    # every copy of a heavily duplicated delivery to one task.
    return deliveries.mapInArrow(
        deduplicate_within_batches, deliveries.schema
    ).dropDuplicates(["delivery_id"])


def with_received_at(feed: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row per receipt of each delivery, with the receipt time as ``received_at``.

    Deliveries missing from ``receipts`` fall back to ``sent_at``.
    """
    receipt_times = receipts.select(
        "delivery_id", col("received_at").cast("timestamp_ntz")
    )
    joined = feed.dropDuplicates(["delivery_id"]).join(
        receipt_times, "delivery_id", "left"
    )
    return joined.withColumn("received_at", coalesce("received_at", "sent_at"))


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` unset in the session. A stream copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
