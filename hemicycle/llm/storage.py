"""Checkpointing for the operators' intermediate tables, which are small relative to the texts."""

from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame

from hemicycle.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    reduce_output_partitions,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = Lock()


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to a small number of files in the shared folder."""
    return checkpoint(reduce_output_partitions(df))


def store_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`store`, but also return the aggregate ``metrics``, computed in the same job."""
    return checkpoint_with_metrics(reduce_output_partitions(df), **metrics)


def store_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Like :func:`store`, but immediately delete the upstream shuffle files to free disk space."""
    conf = df.sparkSession.conf
    sc = df.sparkSession.sparkContext
    # A DataFrame captures this setting on creation, so the session only needs it briefly.
    with _conf_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df_with_cleanup = reduce_output_partitions(df).select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    sc.addJobTag(tag := uuid4().hex)
    try:
        return checkpoint(df_with_cleanup)
    finally:
        # If one side of a join turns out empty, Spark leaves the other running. Its tasks would
        # hold their cores for minutes, waiting for deleted shuffle files.
        sc.removeJobTag(tag)
        sc.cancelJobsWithTag(tag)
