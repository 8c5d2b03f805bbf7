"""Test topic analyses against dense reference decompositions."""

import json

import numpy as np
import pytest

from hemicycle.operators import group_svd
from hemicycle.operators.topics import TopicModel
from hemicycle.plans import maintenance, topics
from tests.support import made_up, plain
from tests.support.compare import assert_same_rows, collect_records

ROUNDING_TOLERANCE = 1.1e-6


@pytest.mark.tables("parliament", "sf0.01")
def test_shard_topics(spark, data_dir, tmp_path):
    actual = collect_records(topics.shard_topics(spark, data_dir, str(tmp_path)))
    by_concept = plain.group_rows(
        sorted(actual, key=lambda row: row["rank"]), "shard", "concept"
    )
    shards = plain.group_topics(data_dir, "shard")
    assert set(by_concept) == {
        (s, c) for s, fit in shards.items() for c in range(len(fit.values))
    }
    for shard, fit in shards.items():
        for concept in fit.settled:
            expected = [
                (shard, concept, rank, term, weight, fit.values[concept])
                for rank, (term, weight) in enumerate(fit.leading(concept), 1)
            ]
            assert_same_rows(by_concept[shard, concept], expected, ROUNDING_TOLERANCE)

    written_terms = {
        (int(file.parent.name.removeprefix("shard=")), line["concept"]): line["terms"]
        for file in tmp_path.glob("shard=*/*.json")
        for line in map(json.loads, file.read_bytes().splitlines())
    }
    assert written_terms == {
        key: [{"term": row["term"], "weight": row["weight"]} for row in ranked]
        for key, ranked in by_concept.items()
    }


def test_period_topic_labels(spark, data_dir):
    actual = collect_records(topics.period_topic_labels(spark, data_dir))
    periods = dict(plain.group_topics(data_dir, "parliamentary_period"))
    periods.pop(None, None)
    assert len(actual) == sum(len(fit.values) for fit in periods.values())
    assert_same_rows(
        [
            row
            for row in actual
            if row["concept"] in periods[row["parliamentary_period"]].settled
        ],
        [
            (
                period,
                concept,
                fit.values[concept],
                ",".join(t for t, _ in fit.leading(concept)),
            )
            for period, fit in periods.items()
            for concept in fit.settled
        ],
    )


def test_cross_shard_topic_matching(spark, data_dir):
    actual = collect_records(topics.cross_shard_topic_matching(spark, data_dir))
    by_concept = plain.group_rows(actual, "shard", "concept")
    fits = plain.group_topics(data_dir, "shard")
    shards = sorted(shard for shard, fit in fits.items() if len(fit.values))
    assert len(actual) == sum(len(fits[shard].values) for shard in shards[:-1])
    for shard, next_shard in zip(shards, shards[1:]):
        fit, next_fit = fits[shard], fits[next_shard]
        _, indices, next_indices = np.intersect1d(
            fit.space.terms, next_fit.space.terms, return_indices=True
        )
        similarities = np.abs(
            fit.directions[:, indices] @ next_fit.directions[:, next_indices].T
        ).round(6)
        for concept in (
            fit.settled if len(next_fit.settled) == len(next_fit.values) else []
        ):
            best_match = similarities[concept].argmax()
            expected = [
                (
                    shard,
                    concept,
                    next_shard,
                    best_match,
                    similarities[concept, best_match],
                )
            ]
            assert_same_rows(by_concept[shard, concept], expected, ROUNDING_TOLERANCE)


@pytest.mark.tables("parliament", "empty")
def test_job_summary_reports_output_counts_per_shard(spark, data_dir, tmp_path):
    actual = maintenance.topics_and_keywords_job(spark, data_dir, str(tmp_path))
    expected = []
    for shard, speeches in plain.group_rows(
        plain.table(data_dir, "speeches"), "shard"
    ).items():
        fit = plain.group_topics(data_dir, "shard").get(shard) or plain.Topics.fit([])
        n_groups = len(
            plain.group_rows(fit.documents, "member_name", "political_party")
        )
        files = (tmp_path / "keywords" / f"shard={shard}").glob("*.json")
        n_lines = sum(len(file.read_bytes().splitlines()) for file in files)
        topic_stats = (
            len(fit.space.terms),
            len(fit.values),
            max(fit.values, default=None),
        )
        expected.append(
            (shard, len(speeches), len(fit.documents), *topic_stats, n_groups, n_lines)
        )
    assert_same_rows(actual, expected)


@pytest.mark.tables("parliament", "handful", "monotone", "sf0.01")
def test_corpus_topic_model_output_and_persistence(spark, data_dir, tmp_path):
    actual = collect_records(topics.corpus_topic_model(spark, data_dir, str(tmp_path)))
    fit = plain.archive_topics(data_dir)
    stable_concepts = fit.settled
    assert len(actual) == fit.directions.size
    assert_same_rows(
        [row for row in actual if row["concept"] in stable_concepts],
        [
            (concept, term, weight, fit.values[concept])
            for concept in stable_concepts
            for term, weight in zip(fit.space.terms, fit.directions[concept])
        ],
        1e-8,
    )
    model = TopicModel.load(spark, str(tmp_path / "model"))
    assert model.vocabulary.terms == fit.space.terms
    assert np.allclose(model.vocabulary.idf, fit.space.idf)
    assert np.allclose(model.singular_values, fit.values)
    assert np.allclose(
        model.directions[stable_concepts], fit.directions[stable_concepts]
    )
    assert np.allclose(model.directions @ model.directions.T, np.eye(len(fit.values)))


def test_speech_concept_weights(spark, data_dir):
    fit = plain.archive_topics(data_dir)
    assert_weights(
        collect_records(topics.speech_concept_weights(spark, data_dir)),
        fit,
        fit.documents,
    )


@pytest.mark.tables("parliament", "monotone")
def test_fold_in_new_speeches(spark, data_dir):
    latest_speeches = plain.current_versions(plain.table(data_dir, "speech_feed"))
    actual = collect_records(topics.fold_in_new_speeches(spark, data_dir))
    assert_weights(
        actual,
        plain.archive_topics(data_dir),
        plain.documents(data_dir, 0, latest_speeches),
    )


def test_shard_speech_concept_weights(spark, data_dir):
    actual = plain.group_rows(
        collect_records(topics.shard_speech_concept_weights(spark, data_dir)), "shard"
    )
    for shard, fit in plain.group_topics(data_dir, "shard").items():
        assert_weights(actual.pop(shard, []), fit, fit.documents)
    assert not actual


def assert_weights(
    actual: list[dict], fit: plain.Topics, documents: list[dict]
) -> None:
    weights = fit.space.matrix(documents) @ fit.directions.T / fit.values
    stable_concepts = fit.settled
    assert len(actual) == weights.size
    assert_same_rows(
        [
            tuple(row.values())[-3:]
            for row in actual
            if row["concept"] in stable_concepts
        ],
        [
            (row["speech_id"], c, row_weights[c])
            for row, row_weights in zip(documents, weights)
            for c in stable_concepts
        ],
        1e-8,
    )


def test_topic_top_speeches(spark, data_dir):
    fit = plain.archive_topics(data_dir)
    expected = []
    for concept in fit.settled:
        scored = zip((fit.matrix @ fit.directions[concept]).round(6), fit.documents)
        top_speeches = sorted(
            scored, key=lambda pair: (-pair[0], pair[1]["speech_id"])
        )[:10]
        expected += [
            (
                concept,
                rank,
                row["speech_id"],
                row["member_name"],
                row["political_party"],
                score,
            )
            for rank, (score, row) in enumerate(top_speeches, 1)
        ]
    actual = topics.topic_top_speeches(spark, data_dir)
    assert_same_rows(
        actual.where(actual.concept.isin(fit.settled)), expected, ROUNDING_TOLERANCE
    )


def test_party_topic_trends(spark, data_dir):
    fit = plain.archive_topics(data_dir)
    scored = [
        row | {"scores": s}
        for row, s in zip(fit.documents, fit.matrix @ fit.directions.T)
    ]
    expected = [
        (*key, concept, len(group), np.mean([row["scores"][concept] for row in group]))
        for concept in fit.settled
        for key, group in plain.group_rows(
            scored, "parliamentary_period", "political_party"
        ).items()
    ]
    actual = topics.party_topic_trends(spark, data_dir)
    assert_same_rows(actual.where(actual.concept.isin(fit.settled)), expected, 1e-7)


@pytest.mark.tables("parliament", "handful")
def test_related_terms(spark, data_dir):
    fit = plain.archive_topics(data_dir)
    embeddings = fit.directions.T * fit.values
    norms = np.linalg.norm(embeddings, axis=1)
    terms = [term for term, norm in zip(fit.space.terms, norms) if norm >= 0.001]
    unit_vectors = embeddings[norms >= 0.001] / norms[norms >= 0.001, None]
    expected = []
    for i, term in enumerate(terms):
        cosines = (unit_vectors @ unit_vectors[i]).round(6)
        neighbours = [j for j in np.argsort(-cosines, kind="stable")[:6] if j != i]
        expected += [
            (term, rank, terms[j], cosines[j])
            for rank, j in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(
        topics.related_terms(spark, data_dir), expected, ROUNDING_TOLERANCE
    )


@pytest.mark.tables("parliament", "handful")
def test_wide_topic_model_captures_near_optimal_energy(spark, data_dir):
    fit = plain.archive_topics(data_dir)
    actual = topics.approx_wide_topic_model(spark, data_dir).toArrow().to_pandas()
    n_topics = min(100, len(fit.spectrum))
    assert len(actual) == n_topics * len(fit.space.terms)
    weights = actual.pivot(index="concept", columns="term", values="weight")
    directions = weights[fit.space.terms].values
    energies = actual.groupby("concept").energy.first().values
    assert np.allclose(directions @ directions.T, np.eye(n_topics), atol=1e-9)
    assert np.allclose(
        energies, ((fit.matrix @ directions.T) ** 2).sum(axis=0), rtol=1e-9
    )
    assert (np.diff(energies) <= 0).all()
    assert energies.sum() >= 0.97 * (fit.spectrum[:100] ** 2).sum()
    assert all(direction.max() >= -direction.min() - 1e-6 for direction in directions)


def test_tied_topics_do_not_depend_on_size_of_other_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(group_svd, "CELLS_PER_BLOCK", 50)
    # Shard 0 spans one block and shard 1 spans two. Within each, all singular values are equal.
    tied_speeches = [
        made_up.make_speech(n, f"a{n} b{n}", shard=int(n >= 20)) for n in range(60)
    ]

    def collect_tied_topics(n_others: int) -> list:
        other_speeches = [
            made_up.make_speech(100 + n, f"c{n % 7} d{n % 11}", shard=2)
            for n in range(n_others)
        ]
        (folder := tmp_path / str(n_others)).mkdir()
        topics_df = topics.shard_topics(
            spark, made_up.write_tables(folder, other_speeches + tied_speeches)
        )
        return sorted(topics_df.where("shard < 2").collect())

    baseline = collect_tied_topics(12)
    assert len(baseline) == 160 and baseline == collect_tied_topics(700)


@pytest.mark.tables("parliament", "handful", "monotone", "sf0.01")
def test_search_archive_by_topic(spark, data_dir, tmp_path):
    fit = plain.archive_topics(data_dir)

    def to_unit_embeddings(documents: list[dict]) -> dict[int, np.ndarray]:
        embeddings = fit.space.matrix(documents) @ fit.directions.T
        norms = np.linalg.norm(embeddings, axis=1)
        embedded = zip(documents, embeddings, norms)
        return {
            row["speech_id"]: vector / norm
            for row, vector, norm in embedded
            if norm >= 0.001
        }

    feed = plain.current_versions(plain.table(data_dir, "speech_feed"))
    archive = to_unit_embeddings(fit.documents)
    queries = to_unit_embeddings(plain.documents(data_dir, 0, feed))
    actual = collect_records(
        topics.search_archive_by_topic(spark, data_dir, str(tmp_path))
    )
    by_query = plain.group_rows(
        sorted(actual, key=lambda row: row["rank"]), "speech_id"
    )
    n_hits = 0
    assert by_query.keys() == queries.keys()
    for query_id, rows in by_query.items():
        cosines = {
            speech_id: vector @ queries[query_id]
            for speech_id, vector in archive.items()
            if speech_id != query_id
        }
        top_cosines = sorted(cosines.values(), reverse=True)[:5]
        similarities = [row["similarity"] for row in rows]
        assert (
            len({row["match_id"] for row in rows})
            == len(top_cosines)
            == rows[-1]["rank"]
        )
        assert np.allclose(similarities, [cosines[row["match_id"]] for row in rows])
        assert similarities == sorted(similarities, reverse=True)
        n_hits += sum(
            similarity >= top_cosines[-1] - 1e-4 for similarity in similarities
        )
    assert n_hits >= 0.95 * len(actual)
    assert spark.read.parquet(str(tmp_path / "index" / "positions")).count() == len(
        archive
    )
