"""Brute-force reference implementations of the analyses, using Python lists and dense matrices."""

import hashlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow.parquet as pq


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parties(data_dir: str) -> list[str]:
    return sorted(row["political_party"] for row in table(data_dir, "focus_parties"))


def tokenise_documents(
    data_dir: str, min_length: int, rows: list[dict] | None = None
) -> list[dict]:
    stop_words = {row["word"].lower() for row in table(data_dir, "stop_words")}
    result = []
    for row in table(data_dir, "speeches") if rows is None else rows:
        text = row["cleaned_speech"]
        elements = (
            [text]
            if isinstance(text, str)
            else [e for e in text or [] if e is not None]
        )
        raw_tokens = [
            token for element in elements for token in element.lower().split(",")
        ]
        tokens = [t for t in raw_tokens if len(t) >= min_length and t not in stop_words]
        result.append(row | {"spoken": raw_tokens, "tokens": tokens})
    return result


def documents(
    data_dir: str, min_length: int, rows: list[dict] | None = None
) -> list[dict]:
    return [
        row
        for row in tokenise_documents(data_dir, min_length, rows)
        if len(row["tokens"]) >= 2
    ]


def party_documents(data_dir: str) -> list[dict]:
    focus_parties = parties(data_dir)
    return [
        row for row in documents(data_dir, 3) if row["political_party"] in focus_parties
    ]


def current_versions(deliveries: list[dict]) -> list[dict]:
    ordered = sorted(deliveries, key=lambda row: (row["sent_at"], row["delivery_id"]))
    return [
        rows[-1]
        for key, rows in group_rows(ordered, "speech_id").items()
        if key is not None
    ]


def group_rows(rows, *keys: str) -> dict:
    """Group rows by the given columns. With several columns, each group key is a tuple."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def merge_documents_by(rows: list[dict], *keys: str) -> list[dict]:
    """Concatenate each group's tokens into one document and add an ``n_speeches`` count."""
    return [
        group[0]
        | {
            "n_speeches": len(group),
            "tokens": [t for row in group for t in row["tokens"]],
        }
        for group in group_rows(rows, *keys).values()
    ]


def draw(salt: str, row: dict) -> int:
    return (
        int(hashlib.md5(f"{salt}:{row['speech_id']}".encode()).hexdigest()[:8], 16)
        % 10000
    )


def split_bucket(row: dict) -> int:
    return draw("split", row)


@dataclass
class Space:
    """A TF-IDF vector space: a vocabulary and its IDF weights."""

    terms: list[str]
    idf: np.ndarray

    @classmethod
    def fit(cls, rows: list[dict], size: int, max_df_percent: int) -> "Space":
        corpus_freq = Counter(token for row in rows for token in row["tokens"])
        doc_freq = Counter(token for row in rows for token in set(row["tokens"]))
        eligible = [
            t for t in corpus_freq if doc_freq[t] * 100 <= max_df_percent * len(rows)
        ]
        terms = sorted(eligible, key=lambda term: (-corpus_freq[term], term))[:size]
        return cls(
            terms, np.log([(len(rows) + 1) / (doc_freq[term] + 1) for term in terms])
        )

    def matrix(self, rows: list[dict]) -> np.ndarray:
        term_ids = {term: term_id for term_id, term in enumerate(self.terms)}
        weights = np.zeros((len(rows), len(self.terms)))
        for row_index, row in enumerate(rows):
            for term, count in Counter(row["tokens"]).items():
                if term in term_ids:
                    weights[row_index, term_ids[term]] = (
                        count * self.idf[term_ids[term]]
                    )
        return weights


@dataclass
class Topics:
    """An LSA model with all non-zero singular values and the top ten right singular vectors."""

    documents: list[dict]
    space: Space
    matrix: np.ndarray
    spectrum: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, rows: list[dict]) -> "Topics":
        space = Space.fit(rows, 8000, 20)
        matrix = space.matrix(rows)
        is_wide = len(rows) < len(space.terms)
        eigvals, eigvecs = np.linalg.eigh(
            matrix @ matrix.T if is_wide else matrix.T @ matrix
        )
        spectrum = np.sqrt(eigvals[eigvals > 1e-12 * eigvals.max(initial=0)][::-1])
        directions = eigvecs.T[::-1][: len(spectrum[:10])].copy()
        if is_wide:
            directions = directions @ matrix / spectrum[:10, None]
        for direction in directions:
            direction *= np.sign(direction[np.argmax(np.abs(direction).round(6))])
        return cls(rows, space, matrix, spectrum, directions)

    @property
    def values(self) -> np.ndarray:
        return self.spectrum[:10]

    @property
    def settled(self) -> list[int]:
        """Indices of concepts with a unique singular value. Ties make the vectors non-unique."""
        multiplicities = np.isclose(self.spectrum, self.values[:, None]).sum(axis=1)
        return np.flatnonzero(multiplicities == 1).tolist()

    def leading(self, concept: int) -> list[tuple[str, float]]:
        weights = self.directions[concept].round(6)
        return [
            (self.space.terms[i], weights[i])
            for i in np.argsort(-weights, kind="stable")[:8]
        ]


@cache
def archive_topics(data_dir: str) -> Topics:
    return Topics.fit(documents(data_dir, 0))


@cache
def group_topics(data_dir: str, by: str) -> dict:
    return {
        key: Topics.fit(rows)
        for key, rows in group_rows(documents(data_dir, 0), by).items()
    }


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_norm_sums = (points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ others.T, 0)


def cluster_means(matrix: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    means = [
        matrix[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)
    ]
    return np.reshape(means, (len(means), matrix.shape[1]))


def silhouettes(matrix: np.ndarray, clusters: np.ndarray) -> list[float | None]:
    """Compute each row's silhouette score from pairwise squared Euclidean distances."""
    sizes = np.bincount(clusters)
    if len(sizes) < 2:
        return [None] * len(matrix)
    scores = []
    membership = np.eye(len(sizes))[clusters]
    for start in range(0, len(matrix), 2000):
        distance_sums = (
            squared_distances(matrix[start : start + 2000], matrix) @ membership
        )
        for row_sums, label in zip(distance_sums, clusters[start:]):
            a = row_sums[label] / max(sizes[label] - 1, 1)
            b = np.delete(row_sums / sizes, label).min()
            scores.append(
                0.0 if sizes[label] == 1 or abs(a - b) < 1e-10 else (b - a) / max(a, b)
            )
    return scores


def naive_bayes(matrix: np.ndarray, rows: list[dict]) -> list[tuple]:
    """Return (speech_id, party, predicted party, probability) for each held-out row."""
    labels = np.array([row["political_party"] for row in rows])
    train_mask = np.array([split_bucket(row) < 7500 for row in rows], bool)
    classes = sorted(
        set(labels[train_mask]), key=lambda party: (-(labels == party).sum(), party)
    )
    if not classes:
        return []
    term_sums = np.array(
        [matrix[train_mask & (labels == c)].sum(axis=0) + 1 for c in classes]
    )
    priors = np.array([(train_mask & (labels == c)).sum() + 1 for c in classes])
    scores = matrix @ np.log(
        term_sums / term_sums.sum(axis=1, keepdims=True)
    ).T + np.log(priors)
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return [
        (
            row["speech_id"],
            row["political_party"],
            str(classes[best]),
            1 / row_odds.sum(),
        )
        for row, row_odds, best, is_train in zip(
            rows, odds, odds.round(9).argmax(axis=1), train_mask
        )
        if not is_train
    ]


@dataclass
class Bayes:
    """Multinomial Naive Bayes on TF-IDF features. The order of ``parties`` breaks ties."""

    space: Space
    parties: list[str]
    n_train: list[int]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, rows: list[dict], training: list[dict], leak_free: bool = False
    ) -> "Bayes":
        space = Space.fit(training if leak_free else rows, 5000, 50)
        party_counts = Counter(row["political_party"] for row in rows)
        train_by_party = group_rows(training, "political_party")
        classes = sorted(
            train_by_party, key=lambda party: (-party_counts[party], party)
        )
        n_train = [len(train_by_party[c]) for c in classes]
        term_sums = np.array(
            [space.matrix(train_by_party[c]).sum(axis=0) + 1 for c in classes]
        )
        priors = (np.array(n_train) + 1) / (len(training) + len(classes))
        likelihoods = term_sums / term_sums.sum(axis=1, keepdims=True)
        return cls(space, classes, n_train, np.log(priors), np.log(likelihoods))

    def scores(self, rows: list[dict]) -> np.ndarray:
        return self.space.matrix(rows) @ self.log_likelihoods.T + self.log_priors

    def predict(self, rows: list[dict]) -> list[dict]:
        """Return the rows with the ``predicted`` party and its ``probability`` added."""
        scores = self.scores(rows)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return [
            row
            | {
                "predicted": self.parties[row_odds.round(9).argmax()],
                "probability": 1 / row_odds.sum(),
            }
            for row, row_odds in zip(rows, odds)
        ]


@cache
def hash_bucket(term: str, n_buckets: int = 5000) -> int:
    """Map a term to a bucket using signed MurmurHash3 (x86, 32-bit, seed 42)."""
    mask = 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & mask

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    state ^= state >> 16
    return (state - (state >> 31 << 32)) % n_buckets
