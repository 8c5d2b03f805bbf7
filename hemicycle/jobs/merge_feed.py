"""Upsert new speeches and corrections into a stored copy of the archive.

The first merge writes a full snapshot to ``speeches/step=1/``. Later merges write only newer
versions to ``deltas/step=<n>/``, without scanning rows that no delivery has changed.
:func:`read_merged` applies the deltas to the snapshot (merge-on-read), and :func:`compact` saves
the result as a new snapshot. Each step is committed with a single rename and nothing is
overwritten, so an interrupted merge leaves the previous table intact. Rows record their source
delivery so that stale, late-arriving versions can be detected. Deliveries with a null speech id
are written to ``quarantine/``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hemicycle.concurrency import run_all
from hemicycle.operators.versions import (
    CORRECTED_COLUMNS,
    as_initial_versions,
    latest_versions,
    filter_newer_versions,
    upsert_versions,
)
from hemicycle.sources import tables
from hemicycle.sources.folders import Folder
from hemicycle.sources.provenance import claim_output
from hemicycle.sources.shards import with_token_lists
from hemicycle.sources.stepped import (
    AppendTable,
    finished_steps,
    next_step,
    step_folder,
)
from hemicycle.sources.workspace import checkpoint


def run(
    spark: SparkSession, speeches_path: str, feed_path: str, output_dir: str
) -> DataFrame:
    """Merge a batch of deliveries and return the table, which is initialised from the archive."""
    archive = tables.read_table(spark, speeches_path)
    tables.require_columns(
        archive, ("speech_id", "shard", *CORRECTED_COLUMNS), speeches_path
    )
    deliveries = tables.read_feed(spark, feed_path)
    output = Folder(spark, output_dir)
    claim_output(output, {"speeches": speeches_path})
    merged, _ = run_all(
        spark,
        lambda: _merge(archive, deliveries, output),
        lambda: _quarantine_invalid_rows(deliveries, output),
    )
    return merged


def read_merged(output: Folder) -> DataFrame | None:
    """Return the latest snapshot with deltas applied, or None if no rows are stored yet."""
    snapshot, step = _read_latest_snapshot(output)
    if snapshot is None or _next_step(output) == step + 1:
        return snapshot
    return upsert_versions(
        snapshot,
        with_token_lists(latest_versions(_deltas_table(output).read_after(step))),
    )


def compact(output: Folder) -> list[Folder]:
    """Compact the deltas into a new snapshot so that reads do not need a join.

    Returns the superseded folders, which can be deleted once their active readers finish.
    """
    snapshot, step = _read_latest_snapshot(output)
    if snapshot is not None and _next_step(output) > step + 1:
        step = _write_snapshot(read_merged(output), output)
    return [
        step_folder(table, finished_step)
        for table in (output / "speeches", _deltas_table(output).folder)
        for finished_step in finished_steps(table)
        if finished_step < step
    ]


def read_quarantine(output: Folder) -> DataFrame:
    return _quarantine_table(output).read()


def _merge(archive: DataFrame, deliveries: DataFrame, output: Folder) -> DataFrame:
    snapshot, step = _read_latest_snapshot(output)
    if snapshot is None:
        base_df = as_initial_versions(with_token_lists(archive)).withColumn(
            "origin", lit("kept")
        )
        initial_snapshot = upsert_versions(
            base_df, with_token_lists(latest_versions(deliveries))
        )
        _write_snapshot(initial_snapshot, output)
        stored_df = read_merged(output)
        return initial_snapshot if stored_df is None else stored_df
    deltas = _deltas_table(output)
    version_cols = ("speech_id", "sent_at", "delivery_id")
    upserted_df = snapshot.filter(col("origin") != "kept")
    existing_versions = upserted_df.select(*version_cols).union(
        deltas.read_after(step).select(*version_cols)
    )
    newer_versions = checkpoint(
        filter_newer_versions(
            checkpoint(latest_versions(deliveries)), existing_versions
        )
    )
    if not newer_versions.isEmpty():
        deltas.append(newer_versions, _next_step(output))
    return read_merged(output)


def _read_latest_snapshot(output: Folder) -> tuple[DataFrame | None, int]:
    """Return the latest snapshot (None if missing or empty) and its step number."""
    step = next_step(output / "speeches") - 1
    folder = step_folder(output / "speeches", step)
    if not folder.children():
        return None, step
    return folder.read().withColumn("shard", col("shard").cast("int")), step


def _write_snapshot(df: DataFrame, output: Folder) -> int:
    step = _next_step(output)
    writer = df.write.partitionBy("origin", "shard")
    step_folder(output / "speeches", step).publish(writer.parquet)
    return step


def _next_step(output: Folder) -> int:
    return max(next_step(output / "speeches"), next_step(_deltas_table(output).folder))


def _deltas_table(output: Folder) -> AppendTable:
    return AppendTable(output / "deltas", tables.FEED_SCHEMA)


def _quarantine_invalid_rows(deliveries: DataFrame, output: Folder) -> None:
    table = _quarantine_table(output)
    invalid_df = deliveries.filter(col("speech_id").isNull()).distinct()
    new_invalid_df = checkpoint(
        invalid_df.join(table.read(), "delivery_id", "left_anti")
    )
    if not new_invalid_df.isEmpty():
        table.append(new_invalid_df, next_step(table.folder))


def _quarantine_table(output: Folder) -> AppendTable:
    return AppendTable(output / "quarantine", tables.FEED_SCHEMA)
