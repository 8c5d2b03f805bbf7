"""Helpers for caching intermediate data and checkpointing it to the cluster's shared folder."""

import logging
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemicycle.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PARTITIONS_PER_FILE = 32

log = logging.getLogger(__name__)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        path = tempfile.mkdtemp(prefix="hemicycle-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def output_folder(spark: SparkSession, output_dir: str | None, label: str) -> Folder:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    if output_dir is not None:
        return Folder(spark, output_dir)
    folder = shared_folder(spark) / f"{label}-{uuid4().hex}"
    log.info("Writing %s to %s", label, folder.path)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and also return aggregate metrics observed in the same job."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(frame.observe(observation, *metric_columns)), observation.get


def reduce_output_partitions(frame: DataFrame) -> DataFrame:
    """Reduce the partition count before writing a table that is much smaller than its input.

    The session's shuffle partitions are sized for the input. One file per partition would create
    thousands of small files, and as many tasks for every downstream read.
    """
    spark = frame.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_files = max(
        spark.sparkContext.defaultParallelism, n_partitions // _PARTITIONS_PER_FILE
    )
    return frame.repartition(n_files) if n_partitions > 2 * n_files else frame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


def ensure_min_parallelism(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by a high-cardinality ``key`` if ``frame`` has fewer partitions than cores.

    Production-sized inputs already have enough splits and are not shuffled.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(n_cores, key)
        if frame.rdd.getNumPartitions() < n_cores
        else frame
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so reading it needs no tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
