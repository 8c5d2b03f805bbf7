"""Check clustering invariants and validate the reports against the same cluster assignments."""

import csv
import json
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pytest

from hemicycle.plans import clustering
from tests.support import made_up, plain
from tests.support.compare import assert_same_rows, collect_records


@dataclass
class ClusteredCorpus:
    """A dataset's documents and their corresponding ``speech_clusters`` output rows."""

    documents: list[dict]
    space: plain.Space
    matrix: np.ndarray
    rows: list[dict]
    clusters: np.ndarray


@cache
def cluster_once(spark, data_dir: str) -> ClusteredCorpus:
    documents, space, matrix = speech_vectors(data_dir)
    rows = align_to_documents(
        collect_records(clustering.speech_clusters(spark, data_dir)),
        documents,
        "speech_id",
    )
    return ClusteredCorpus(
        documents, space, matrix, rows, np.array([r["cluster"] for r in rows], int)
    )


@pytest.fixture
def standard(spark, data_dir) -> ClusteredCorpus:
    return cluster_once(spark, data_dir)


def speech_vectors(data_dir: str) -> tuple[list[dict], plain.Space, np.ndarray]:
    documents = plain.documents(data_dir, 3)
    space = plain.Space.fit(documents, 2000, 50)
    return documents, space, space.matrix(documents)


def align_to_documents(
    rows: list[dict], documents: list[dict], *keys: str
) -> list[dict]:
    """Return one row per document, matched on ``keys`` and in document order."""
    by_key = plain.group_rows(rows, *keys)
    assert len(rows) == len(documents)
    return [by_key[key][0] for key in plain.group_rows(documents, *keys)]


def assert_valid_clustering(
    rows: list[dict], matrix: np.ndarray, k: int = 4
) -> np.ndarray:
    """Assert the clustering invariants and return the cluster labels."""
    clusters = np.array([row["cluster"] for row in rows], int)
    vectors = [(vector.round(9) + 0.0).tobytes() for vector in matrix]
    assert set(clusters) == set(range(min(k, len(set(vectors)))))
    assert len(set(zip(vectors, clusters))) == len(set(vectors))
    distances = plain.squared_distances(matrix, plain.cluster_means(matrix, clusters))
    assigned_distances = distances[np.arange(len(matrix)), clusters]
    assert (
        assigned_distances <= distances.min(axis=1, initial=np.inf) + 1e-9
    ).sum() >= 0.8 * len(matrix)
    if rows and "squared_distance" in rows[0]:
        assert np.allclose(
            [row["squared_distance"] for row in rows], assigned_distances
        )
    return clusters


@pytest.mark.tables("parliament", "handful", "monotone", "empty", "sf0.01")
def test_speech_clusters(standard):
    assert_valid_clustering(standard.rows, standard.matrix)
    scores = plain.silhouettes(standard.matrix, standard.clusters)
    expected = [
        (row["speech_id"], row["member_name"], row["political_party"], cluster, score)
        for row, cluster, score in zip(standard.documents, standard.clusters, scores)
    ]
    assert_same_rows(standard.rows, expected)


def test_synthetic_topics_are_recovered_and_reported(spark, tmp_path):
    topics = ["land farm", "land herd", "sea ship", "sea fish"]
    speeches = [
        made_up.make_speech(
            n, f"{topic.split()[0]} {topic} " * 3 + f"aside{n}", member_name=topic
        )
        for n, topic in enumerate(topics * 10)
    ]
    data_dir = made_up.write_tables(tmp_path / "tables", speeches)
    actual = collect_records(
        clustering.speech_clusters(spark, data_dir, str(tmp_path / "report"))
    )
    assert len(plain.group_rows(actual, "cluster", "member_name")) == 4
    (report,) = (
        json.loads(file.read_text()) for file in (tmp_path / "report").glob("*.json")
    )
    mean = pytest.approx(np.mean([row["silhouette"] for row in actual]))
    assert report == {
        "n_documents": 40,
        "clusters": [0, 1, 2, 3],
        "mean_silhouette": mean,
    }


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (clustering.cluster_member_report, "member_name"),
        (clustering.cluster_party_report, "political_party"),
    ],
)
def test_report_counts_are_written_to_csv(
    spark, data_dir, standard, tmp_path, report, column
):
    expected = [
        (*key, sum(row["member_name"] is not None for row in group))
        for key, group in plain.group_rows(standard.rows, "cluster", column).items()
    ]
    assert_same_rows(report(spark, data_dir, str(tmp_path)), expected)
    csv_rows = Counter()
    for file in tmp_path.glob("cluster=*/*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            csv_rows.update((file.parent.name, *line) for line in csv.reader(lines))
    assert csv_rows == Counter(
        (f"cluster={c}", name or "", str(n)) for c, name, n in expected
    )


def test_cluster_summary(spark, data_dir, standard):
    expected = []
    for cluster, group in plain.group_rows(standard.rows, "cluster").items():
        vectors = standard.matrix[standard.clusters == cluster]
        centroid = vectors.mean(axis=0)
        n_with_party = sum(row["political_party"] is not None for row in group)
        inertia = ((vectors - centroid) ** 2).sum()
        expected.append(
            (cluster, len(group), n_with_party, np.linalg.norm(centroid), inertia)
        )
    assert_same_rows(clustering.cluster_summary(spark, data_dir), expected, 1e-7)


def test_cluster_silhouettes(spark, data_dir, standard):
    def mean_silhouette(rows: list[dict]) -> float | None:
        return (
            np.mean([row["silhouette"] for row in rows])
            if standard.clusters.any()
            else None
        )

    expected = [
        (cluster, len(rows), mean_silhouette(rows), mean_silhouette(standard.rows))
        for cluster, rows in plain.group_rows(standard.rows, "cluster").items()
    ]
    assert_same_rows(clustering.cluster_silhouettes(spark, data_dir), expected)


def test_cluster_centres(spark, data_dir, standard):
    expected = []
    for cluster, mean in enumerate(
        plain.cluster_means(standard.matrix, standard.clusters)
    ):
        size = (standard.clusters == cluster).sum()
        ranked = enumerate(np.argsort(-mean.round(12), kind="stable"), 1)
        expected += [
            (cluster, standard.space.terms[i], size, mean[i], rank)
            for rank, i in ranked
        ]
    assert_same_rows(clustering.cluster_centres(spark, data_dir), expected)


def test_cluster_rosters(spark, data_dir, standard):
    members = {(row["cluster"], "member", row["member_name"]) for row in standard.rows}
    parties = {
        (row["cluster"], "party", row["political_party"]) for row in standard.rows
    }
    assert_same_rows(clustering.cluster_rosters(spark, data_dir), members | parties)


@pytest.mark.parametrize("only", [None, 1])
def test_listing_is_sorted_by_party(spark, data_dir, standard, only):
    actual = clustering.cluster_speech_listing(spark, data_dir, only).collect()
    counts = Counter(
        row["cluster"] for row in standard.rows if row["political_party"] is not None
    )
    expected = [
        (*list(row.values())[:4], counts[row["cluster"]])
        for row in standard.rows
        if only in (None, row["cluster"])
    ]
    assert_same_rows(actual, expected)
    sort_keys = [
        (row.political_party is not None, row.political_party) for row in actual
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.tables("parliament", "handful")
def test_cluster_count_sweep(spark, data_dir):
    documents, _, matrix = speech_vectors(data_dir)
    rows_by_k = plain.group_rows(
        collect_records(clustering.cluster_count_sweep(spark, data_dir)), "k"
    )
    assert set(rows_by_k) == set(range(2, 9) if documents else [])
    for k, rows in rows_by_k.items():
        clusters = assert_valid_clustering(
            align_to_documents(rows, documents, "speech_id"), matrix, k
        )
        mean = np.mean(plain.silhouettes(matrix, clusters)) if clusters.max() else None
        assert_same_rows({(row["mean_silhouette"],) for row in rows}, [(mean,)])


def test_unit_length_clusters(spark, data_dir):
    documents, _, matrix = speech_vectors(data_dir)
    df = clustering.unit_length_speech_clusters(spark, data_dir)
    actual = align_to_documents(collect_records(df), documents, "speech_id")
    assert np.allclose([row["norm"] for row in actual], np.linalg.norm(matrix, axis=1))
    assert_valid_clustering(actual, normalise_rows(matrix))


def test_scaled_clusters(spark, data_dir):
    documents, _, matrix = speech_vectors(data_dir)
    df = clustering.scaled_speech_clusters(spark, data_dir)
    scaled = 2 * matrix / matrix.max(axis=0, initial=0) - 1
    assert_valid_clustering(
        align_to_documents(collect_records(df), documents, "speech_id"), scaled
    )


@pytest.mark.tables("parliament", "monotone")
def test_concept_space_clusters(spark, data_dir):
    model = plain.archive_topics(data_dir)
    projections = model.matrix @ model.directions.T
    projections[np.linalg.norm(projections, axis=1) < 0.001] = 0
    df = clustering.concept_space_clusters(spark, data_dir)
    actual = align_to_documents(collect_records(df), model.documents, "speech_id")
    assert np.allclose(
        [row["norm"] for row in actual], np.linalg.norm(projections, axis=1)
    )
    assert_valid_clustering(actual, normalise_rows(projections))


def test_member_clusters(spark, data_dir):
    keys = ("member_name", "political_party")
    speakers, matrix = member_vectors(data_dir, *keys)
    actual = align_to_documents(
        collect_records(clustering.member_clusters(spark, data_dir)), speakers, *keys
    )
    assert [row["n_speeches"] for row in actual] == [
        row["n_speeches"] for row in speakers
    ]
    assert_valid_clustering(actual, matrix)


def test_similar_members(spark, data_dir):
    members, matrix = member_vectors(data_dir, "member_name")
    indices = {row["member_name"]: index for index, row in enumerate(members)}
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, 0)
    actual = plain.group_rows(
        collect_records(clustering.similar_members(spark, data_dir)), "member_name"
    )
    for member, index in indices.items():
        ranked = sorted(actual.get(member, []), key=lambda row: row["rank"])
        expected = [
            cosine for cosine in sorted(cosines[index], reverse=True)[:5] if cosine > 0
        ]
        assert [row["rank"] for row in ranked] == list(range(1, len(expected) + 1))
        assert len({row["similar_member"] for row in ranked}) == len(expected)
        assert np.allclose([row["similarity"] for row in ranked], expected)
        assert np.allclose(
            [cosines[index, indices[row["similar_member"]]] for row in ranked], expected
        )


@pytest.mark.tables("sf0.1")
@pytest.mark.parametrize("n_copies", [0, 1000])
def test_similar_members_reach_90_percent_of_exact_similarity(
    spark, data_dir, tmp_path, n_copies
):
    speeches = plain.table(data_dir, "speeches")
    duplicates = [
        made_up.make_speech(n, f"made{n % 4} upword{n % 4}", member_name=str(n))
        for n in range(n_copies)
    ]
    stop_words = [row["word"] for row in plain.table(data_dir, "stop_words")]
    data_dir = made_up.write_tables(
        tmp_path, speeches + duplicates, stop_lines=stop_words
    )
    members, matrix = member_vectors(data_dir, "member_name")
    indices = {row["member_name"]: index for index, row in enumerate(members)}
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, 0)
    actual_totals = np.zeros(len(members))
    for member, _, neighbour, similarity in clustering.similar_members(
        spark, data_dir
    ).collect():
        assert similarity == pytest.approx(cosines[indices[member], indices[neighbour]])
        actual_totals[indices[member]] += similarity
    exact_totals = np.sort(cosines)[:, -5:].sum(axis=1)
    n_real = len(members) - n_copies
    assert actual_totals[:n_real].sum() >= 0.9 * exact_totals[:n_real].sum()
    assert np.allclose([actual_totals[n_real:], exact_totals[n_real:]], 5)


def member_vectors(data_dir: str, *keys: str) -> tuple[list[dict], np.ndarray]:
    documents = [
        row for row in plain.documents(data_dir, 3) if row["member_name"] is not None
    ]
    groups = plain.merge_documents_by(documents, *keys)
    return groups, normalise_rows(plain.Space.fit(groups, 2000, 30).matrix(groups))


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
