"""Speech versioning. The current version is the latest by ``sent_at``, then ``delivery_id``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    first,
    lit,
    row_number,
    struct,
    when,
)

from hemicycle.operators.joins import LookupTable
from hemicycle.operators.ranking import top_k

# Columns of an archived speech that a correction overwrites.
CORRECTED_COLUMNS = (
    "member_name",
    "political_party",
    "parliamentary_period",
    "cleaned_speech",
)

MIN_SPLITS_TO_NARROW = 256
MAX_NAMED_FILES = 20_000


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each speech. Each task shuffles at most one row per speech."""
    valid_deliveries = deliveries.filter(col("speech_id").isNotNull())
    return top_k(valid_deliveries, 1, ["speech_id"], _latest_first_order()).drop("rank")


def as_initial_versions(archive: DataFrame) -> DataFrame:
    """Add null version columns to archived speeches so that any delivery supersedes them."""
    return archive.withColumns(
        {
            "sent_at": lit(None).cast("timestamp_ntz"),
            "delivery_id": lit(None).cast("bigint"),
        }
    )


def find_speeches(table: DataFrame, ids: LookupTable) -> DataFrame:
    """Return the rows of a file-backed table whose ``speech_id`` is in ``ids``.

    For a large table, the ID column is scanned first to prune files. Text is then read only from
    files that contain a match, unless there are more than ``MAX_NAMED_FILES`` of them.
    """

    def filter_by_ids(rows: DataFrame) -> DataFrame:
        return ids.join(rows, ["speech_id"], "left_semi", spread_by=None)

    if table.rdd.getNumPartitions() >= MIN_SPLITS_TO_NARROW:
        file_path = col("_metadata.file_path")
        matched_files = (
            filter_by_ids(table.select("speech_id", file_path))
            .select("file_path")
            .distinct()
        )
        paths = [path for (path,) in matched_files.take(MAX_NAMED_FILES + 1)]
        if len(paths) <= MAX_NAMED_FILES:
            table = table.filter(file_path.isin(paths))
    return filter_by_ids(table)


def compute_changelog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the changelog from applying ``incoming`` :func:`latest_versions` to ``existing``.

    An incoming version newer than all existing ones has ``sign`` 1, and the version it replaces
    has ``sign`` -1. Duplicate and stale versions produce no rows.
    """
    retractions = existing.withColumn("sign", lit(-1))
    newest_first = Window.partitionBy("speech_id").orderBy(
        *_latest_first_order(), "sign"
    )
    is_change = (first("sign").over(newest_first) == 1) & (
        row_number().over(newest_first) <= 2
    )
    versions = incoming.withColumn("sign", lit(1)).unionByName(retractions)
    return (
        versions.withColumn("is_change", is_change)
        .filter("is_change")
        .drop("is_change")
    )


def filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the ``incoming`` versions that are newer than all ``existing`` ones for their speech.

    ``incoming`` should be the materialised output of :func:`latest_versions`.
    """
    version_key = struct("sent_at", "delivery_id")
    matched = LookupTable(incoming.select("speech_id")).join(
        existing, ["speech_id"], "left_semi", spread_by=None
    )
    matched = matched.select(
        col("speech_id").alias("held_id"), version_key.alias("held_stamp")
    )
    is_stale = (col("speech_id") == col("held_id")) & (version_key <= col("held_stamp"))
    return incoming.join(matched, is_stale, "left_anti")


def upsert_versions(target: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert newer ``versions``, one per speech, into ``target``.

    Columns that deliveries do not include keep their existing values. ``origin`` changes from
    'kept' to 'updated' for matched rows and is 'inserted' for new speeches. As long as the IDs of
    the corrected speeches can be broadcast, the other target rows are never shuffled.
    """
    aliases = {
        name: f"_new_{name}" for name in (*CORRECTED_COLUMNS, "sent_at", "delivery_id")
    }
    source = LookupTable.stored(
        versions.select("speech_id", *aliases).withColumnsRenamed(aliases)
    )
    is_matched = col(aliases["delivery_id"]).isNotNull()
    origin = col("origin")
    update_exprs = {
        name: when(is_matched, col(alias)).otherwise(col(name))
        for name, alias in aliases.items()
    }
    matched_ids = source.join(
        target.select("speech_id"), ["speech_id"], "left_semi", spread_by=None
    )
    candidates, unchanged = target, target.limit(0)
    if not source.is_small:
        matched_lookup = LookupTable.stored(matched_ids)
        matched_ids = matched_lookup.table
        if matched_lookup.is_small:
            matched_ids = broadcast(matched_ids)
            candidates, unchanged = (
                target.join(matched_ids, "speech_id", how) for how in ("semi", "anti")
            )
    updated = (
        source.join(candidates, ["speech_id"], "left", spread_by=None)
        .withColumns(update_exprs)
        .withColumn(
            "origin", when(is_matched & (origin == "kept"), "updated").otherwise(origin)
        )
        .select(*target.columns)
    )
    new_rows = source.table.join(matched_ids, "speech_id", "left_anti").toDF(
        "speech_id", *aliases
    )
    inserted = new_rows.withColumn("origin", lit("inserted"))
    return updated.unionByName(unchanged).unionByName(
        inserted, allowMissingColumns=True
    )


def _latest_first_order() -> list[Column]:
    return [desc_nulls_last("sent_at"), desc_nulls_last("delivery_id")]
