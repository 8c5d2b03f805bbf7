"""Check that the large-data code paths, forced by lowering thresholds, give the same results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, md5, spark_partition_id

from hemicycle.linalg.sparse import SparseRows
from hemicycle.operators import (
    group_svd,
    group_topics,
    joins,
    similarity,
    svd,
    versions,
    vocabulary,
)
from hemicycle.operators.keywords import build_group_bags
from hemicycle.operators.ranking import top_k
from hemicycle.operators.topics import concept_terms
from hemicycle.plans import features
from hemicycle.plans.inputs import InputTables
from hemicycle.plans.topics import fit_archive_topics
from hemicycle.sources.workspace import (
    checkpoint_with_metrics,
    reduce_output_partitions,
)
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_records


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_speech_lookup_reads_only_matching_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(versions, "MIN_SPLITS_TO_NARROW", 1)
    spark.range(0, 80, 1, 8).toDF("speech_id").write.parquet(str(tmp_path / "table"))
    speeches = spark.read.parquet(str(tmp_path / "table"))
    actual = versions.find_speeches(
        speeches, joins.LookupTable(spark.range(3, 5).toDF("speech_id"))
    )
    assert actual.rdd.getNumPartitions() == 1
    assert_same_rows(actual, [(3,), (4,)])


def test_lookup_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(400_000).select(
        "id", md5(F.bin("id")), (col("id") < 0).alias("key")
    )
    lookup = spark.range(2).select((col("id") > 0).alias("key"))
    joined = joins.lookup_join(df, lookup, ["key"], spread_by="id").checkpoint()
    sizes = [size for _, size in joined.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == 400_000 and max(sizes) < 200_000


def test_salting_replicates_only_hot_keys_of_large_lookup_table(spark):
    df = spark.range(300_000).withColumn(
        "key", greatest("id", lit(100_000)).cast("int")
    )
    lookup = spark.range(100_000, 300_000).toDF("key")
    _, salted = joins._salt_hot_keys(df, lookup, ["key"], "id")
    assert (
        salted.filter("key = 100000").count() > 300
        and salted.count() < 1.1 * lookup.count()
    )


def test_small_table_is_checkpointed_with_metrics_in_few_partitions(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 5 * cores)
    df, metrics = checkpoint_with_metrics(
        reduce_output_partitions(session.range(0, 9, 1, 99)), n=F.count("*")
    )
    assert (df.count(), metrics, df.rdd.getNumPartitions()) == (9, {"n": 9}, cores)


def test_multi_block_shard_svd_matches_reference(spark, parliament, monkeypatch):
    monkeypatch.setattr(group_svd, "CELLS_PER_BLOCK", 1500)
    monkeypatch.setattr(group_svd, "FAN_IN", 3)
    monkeypatch.setattr(group_topics, "GROUPS_AT_ONCE", 3)
    documents = InputTables(spark, parliament).topic_documents("shard")
    topics = group_topics.fit_group_topics(documents, "shard")
    expected = [
        (shard, concept, term_id, term, model.directions[concept, term_id], value)
        for shard, model in plain.group_topics(parliament, "shard").items()
        for concept, value in enumerate(model.values)
        for term_id, term in enumerate(model.space.terms)
    ]
    assert_same_rows(concept_terms(topics, ["shard"]), expected, 1e-8)


def test_single_block_svd_uses_distributed_passes(spark, monkeypatch):
    matrix = np.random.default_rng(2).normal(size=(30, 12))
    passes = []
    gram_times = group_svd._gram_times
    monkeypatch.setattr(
        group_svd,
        "_gram_times",
        lambda *args: passes.append(gram_times(*args)) or passes[-1],
    )
    entries = spark.createDataFrame(
        [(0, *index, float(value)) for index, value in np.ndenumerate(matrix)],
        "matrix int, row bigint, term_id int, value double",
    )
    [(values, vectors)] = group_svd.compute_batched_svd(
        entries, [group_svd.MatrixShape(12, matrix.size)], 2
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert np.allclose(values, exact_values[:2])
    assert np.allclose(np.abs(vectors @ exact_vectors[:2].T), np.eye(2))
    # Converging in one pass would mean a single task had already computed the singular vectors.
    assert len(passes) > 1


def make_dense_vector_df(spark, matrix: np.ndarray) -> DataFrame:
    df = spark.createDataFrame(
        pa.table({"id": range(len(matrix)), "values": list(matrix)})
    )
    return df.select("id", array_to_vector("values").alias("features")).checkpoint()


def test_partial_products_are_aggregated_on_executors(spark, monkeypatch):
    monkeypatch.setattr(svd, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(svd, "FAN_IN", 3)
    matrix, probe = np.split(np.random.default_rng(1).normal(size=(53, 6)), [50])
    with svd.row_blocks(make_dense_vector_df(spark, matrix).repartition(10)) as blocks:
        assert np.allclose(blocks.gram_times(probe), probe @ matrix.T @ matrix)


def test_topic_fit_recovers_from_executor_cache_loss(spark, parliament, monkeypatch):
    context = spark.sparkContext._jsc
    gram_times = svd.RowBlocks.gram_times

    def evict_cache_and_multiply(
        blocks: svd.RowBlocks, vectors: np.ndarray
    ) -> np.ndarray:
        for rdd_id in context.getPersistentRDDs():
            context.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return gram_times(blocks, vectors)

    monkeypatch.setattr(svd.RowBlocks, "gram_times", evict_cache_and_multiply)
    _, model = fit_archive_topics(InputTables(spark, parliament))
    assert np.allclose(model.directions, plain.archive_topics(parliament).directions)


@pytest.mark.parametrize("noise", [0.3, 30], ids=["clustered", "shapeless"])
def test_deep_tree_search_approximates_exact_nearest_neighbours(
    spark, monkeypatch, noise
):
    monkeypatch.setattr(similarity, "MAX_TILE_ITEMS", 200)
    rng = np.random.default_rng(2)
    matrix = np.tile(rng.normal(size=(30, 16)), (30, 1)) + noise * rng.normal(
        size=(900, 16)
    )
    matrix[:300] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -1)

    vectors = make_dense_vector_df(spark, matrix)
    actual = collect_records(
        similarity.nearest_neighbours(vectors, "id", 16, 5, fan_out=8)
    )
    assert (
        len({(row["id"], row["neighbour"]) for row in actual}) == len(actual) == 5 * 900
    )
    assert all(
        np.isclose(row["similarity"], cosines[row["id"], row["neighbour"]])
        for row in actual
    )
    assert (
        sum(row["similarity"] for row in actual)
        >= 0.97 * np.sort(cosines)[:, -5:].sum()
    )


def test_top_k_applies_partial_limit_before_final_ranking(spark, capsys):
    df = spark.range(9000).withColumn("part", col("id") % 3 == 0)
    assert "Partial" in get_query_plan(top_k(df, 5, ["part"], ["id"]), capsys)
    salted_top_k = top_k(df, 2000, ["part"], ["id"], spread_by="id")
    assert "xxhash64" in get_query_plan(salted_top_k, capsys)
    assert_same_rows(
        salted_top_k.filter("part"), [(3 * n, True, n + 1) for n in range(2000)]
    )


def test_scans_are_pruned_and_text_is_tokenised_once(spark, parliament, capsys):
    documents = InputTables(spark, parliament).party_documents().select("tokens")
    plan = get_query_plan(documents, capsys)
    assert "PushedFilters: [In(political_party" in plan
    assert "member_name" not in plan
    assert plan.count("lower(") == 1


def test_tfidf_plan_has_no_shuffle_cache_or_python_udf(spark, parliament, capsys):
    plan = get_query_plan(features.speech_tfidf(spark, parliament), capsys)
    assert (
        "hashpartitioning" not in plan
        and "InMemory" not in plan
        and "Python" not in plan
    )


def directions(n_vectors: int, n_features: int) -> np.ndarray:
    matrix = np.random.default_rng(3).normal(size=(n_vectors, n_features))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spy_on_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Wrap a function in a pass-through spy and return a live list of its positional arguments."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_vectors_are_shuffled_only_for_levels_too_large_to_broadcast(
    spark, monkeypatch
):
    items = similarity._to_sparse_items(
        make_dense_vector_df(spark, directions(150, 4)), "id"
    )
    shuffle_calls = spy_on_calls(monkeypatch, similarity, "_best")
    broadcast_result = similarity._LeaderTree(items, 4, 4).search(items, 4, 3).collect()
    assert (len(broadcast_result), len(shuffle_calls)) == (3 * 150, 1)

    monkeypatch.setattr(similarity, "MAX_GUIDE_BYTES", 2000)
    tree = similarity._LeaderTree(items, 4, 4)
    assert_same_rows(tree.search(items, 4, 3), broadcast_result)
    assert len(shuffle_calls) > 2


def make_packed_blocks(spark, n_matrices: int, n_cells: int) -> DataFrame:
    """Build packed blocks for matrices that each have ``n_cells`` single-entry rows."""
    entries = spark.range(n_matrices * n_cells).selectExpr(
        f"int(id % {n_matrices}) AS matrix",
        "id AS row",
        "int(id % 7) AS term_id",
        "1d AS value",
    )
    return group_svd._blocks(entries, [group_svd.MatrixShape(7, n_cells)] * n_matrices)


def test_each_full_block_gets_its_own_partition(spark, monkeypatch):
    monkeypatch.setattr(group_svd, "CELLS_PER_BLOCK", 200)
    n_blocks = 2 * spark.sparkContext.defaultParallelism
    counts = (
        make_packed_blocks(spark, 1, 200 * n_blocks)
        .groupBy(spark_partition_id())
        .count()
    )
    assert [count for _, count in counts.collect()] == [1] * n_blocks


def test_wide_gram_product_is_reduced_to_one_row_before_collect(spark, monkeypatch):
    matrix, probe = np.split(directions(32, 8000), [10])
    vectors = make_dense_vector_df(spark, matrix).repartition(10)
    collected, to_arrow = [], type(vectors).toArrow
    monkeypatch.setattr(
        type(vectors),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    with svd.row_blocks(vectors) as blocks:
        assert np.allclose(blocks.gram_times(probe), probe @ matrix.T @ matrix)
    assert list(map(len, collected)) == [1]


def test_speeches_are_rebalanced_by_speaker_before_term_counting(
    spark, parliament, capsys
):
    documents = InputTables(spark, parliament).topic_documents("shard", "member_name")
    build_group_bags(documents, ["shard", "member_name"], "spoken").explain()
    plan = capsys.readouterr().out
    assert 0 < plan.find("partial_count") < plan.find("REBALANCE_PARTITIONS_BY_COL")


def test_upsert_without_broadcast_does_not_shuffle_unchanged_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)

    def make_speeches(start: int, stop: int, text: str) -> DataFrame:
        df = spark.range(start, stop, 1, 2).toDF("speech_id")
        return df.withColumns({name: lit(text) for name in versions.CORRECTED_COLUMNS})

    archive = versions.as_initial_versions(make_speeches(0, 100, "a")).withColumn(
        "origin", lit("kept")
    )
    feed = versions.as_initial_versions(make_speeches(90, 200, "b")).withColumn(
        "delivery_id", lit(1)
    )
    merged = (
        versions.upsert_versions(archive, feed)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(
        (row.speech_id, row.cleaned_speech, row.origin) for row in merged
    ) == [
        *((speech_id, "a", "kept") for speech_id in range(90)),
        *((speech_id, "b", "updated") for speech_id in range(90, 100)),
        *((speech_id, "b", "inserted") for speech_id in range(100, 200)),
    ]
    partition_pairs = {
        (row.task, row.speech_id // 50) for row in merged if row.origin == "kept"
    }
    assert len(partition_pairs) == len(dict(partition_pairs)) == 2


def test_term_counting_splits_skewed_speaker_partition(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    documents = session.range(0, 20_000, 1, 4).selectExpr(
        "id < 0 AS speaker", "array(string(id % 500)) AS tokens"
    )
    bags = build_group_bags(documents, ["speaker"])
    assert sorted(row.tf for row in bags.collect()) == [40] * 500 + [20_000]
    assert "skewed" in get_query_plan(bags, capsys)


def test_wide_beam_search_sends_each_query_once_per_cell_group_and_caps_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "MAX_TILE_BYTES", 30_000)
    matrix = directions(300, 20)
    items = similarity._to_sparse_items(make_dense_vector_df(spark, matrix), "id")
    tree = similarity._LeaderTree(items, 20, 20)
    tiling_calls = spy_on_calls(monkeypatch, similarity, "_tiles_per_district")
    actual = tree.search(items, tree.n_cells, 2).select("item", "rank", "neighbour")
    nearest = np.argsort(-matrix @ matrix.T)[:, 1:3]
    assert_same_rows(
        actual, [(i, n + 1, int(j)) for (i, n), j in np.ndenumerate(nearest)]
    )

    [(queries, candidates)] = tiling_calls
    assert tree.n_cells > 8 and queries.count() == 300
    tiles, _ = similarity._tiles_per_district(queries, candidates)
    assert_same_rows(tiles.table.select("n_visit_tiles", "n_member_tiles"), [(3, 3)])


def test_gram_product_does_not_copy_arrow_batch(spark, monkeypatch):
    # Keep the broadcast probe vectors alive so the task function can be rerun locally below.
    monkeypatch.setattr("pyspark.Broadcast.destroy", lambda _: None)
    vectors = make_dense_vector_df(spark, directions(2, 4))
    map_calls = spy_on_calls(monkeypatch, type(vectors), "mapInArrow")
    with svd.row_blocks(vectors) as blocks:
        blocks.gram_times(np.ones((1, 4)))
    _, multiply, _ = map_calls[-1]
    rows = SparseRows.from_lengths(np.full(1000, 4), np.arange(4000) % 4, np.ones(4000))
    batch = pa.RecordBatch.from_pylist(
        [rows.pack() | {"weights": np.ones(1000).tobytes()}] * 100
    )

    tracemalloc.start()
    try:
        [product] = multiply([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.frombuffer(product["product"][0].as_py()).tolist() == [400_000] * 4
    assert peak_bytes < batch.nbytes / 4


@pytest.mark.parametrize("n_cells", [150, 2400])
def test_entries_per_partition_stay_bounded_with_many_shards(
    spark, monkeypatch, n_cells
):
    monkeypatch.setattr(group_svd, "CELLS_PER_BLOCK", 600)
    n_shards = spark.sparkContext.defaultParallelism + 1
    by_partition = make_packed_blocks(spark, n_shards, n_cells).groupBy(
        spark_partition_id()
    )
    sizes = [
        size for _, size in by_partition.agg(F.sum(length("values") / 8)).collect()
    ]
    assert sum(sizes) == n_shards * n_cells and max(sizes) < 2 * 600


def test_block_packing_sorts_one_row_per_speech(spark, monkeypatch):
    counts = np.random.default_rng(4).integers(1, 30, size=(12, 3))
    rows = [
        (n, n % 2, np.repeat(list("abc"), row).tolist()) for n, row in enumerate(counts)
    ]
    documents = spark.createDataFrame(
        [*rows, (12, 0, ["rare"])], "speech_id bigint, shard int, tokens array<string>"
    )
    block_calls = spy_on_calls(monkeypatch, group_svd, "_blocks")
    rule = vocabulary.VocabularyRule(3)
    topics = group_topics.fit_group_topics(documents, "shard", rule=rule).filter(
        "shard = 0"
    )
    [(block_input, _)] = block_calls
    assert block_input.count() == len(counts)
    expected = np.linalg.svdvals(counts[::2] * np.log(8 / 7))
    assert np.allclose(topics.first().singular_values, expected)
