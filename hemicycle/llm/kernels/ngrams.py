"""Hashed character n-gram vectorisation and cosine similarity to language centroids."""

from dataclasses import dataclass

import numpy as np

BUCKET_BITS = 16
N_BUCKETS = 2**BUCKET_BITS
MAX_ORDER = 3

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK = 2**20
_N_ITERATIONS = 8
_TEXTS_PER_CENTROID = 25


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and counts of all n-grams up to ``MAX_ORDER``."""
    if len(text) <= _CHUNK:
        return np.unique(_hash_ngrams(text), return_counts=True)
    counts = sum(
        np.bincount(
            _hash_ngrams(text[start : start + _CHUNK + MAX_ORDER - 1]),
            minlength=N_BUCKETS,
        )
        for start in range(0, len(text), _CHUNK)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hash buckets of the n-grams that start within the first chunk."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes_by_order = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_ORDER):
        prefix = hashes_by_order[-1][:-1]
        hashes_by_order.append(
            (prefix ^ prefix >> 15 ^ code_points[offset:]) * _HASH_MULTIPLIER
        )
    return (
        np.concatenate([hashes[:_CHUNK] for hashes in hashes_by_order])
        >> 32 - BUCKET_BITS
    )


def unit_tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets and values of a non-empty text's unit TF-IDF vector, with sublinear TF."""
    buckets, counts = count_ngrams(text)
    weights = np.sqrt(counts, dtype=np.float32) * idf[buckets]
    return buckets, weights / np.linalg.norm(weights)


def _squared_tangent_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Return the squared tangent. Within a language it decays roughly as a power of text length."""
    return 1 / np.clip(cosine, 1e-6, 1 - 1e-6) ** 2 - 1


def fit_language(texts: list[str], idf: np.ndarray, n_centroids: int) -> dict:
    """Cluster one language's texts with spherical k-means and model their centroid distances.

    Returns the ``centroids``, and the ``scale`` and ``power`` of the power law that gives the
    expected distance for a text length.
    """
    texts = sorted(texts, key=lambda text: (len(text), text))
    vectors = [unit_tfidf_vector(text, idf) for text in texts]
    n_clusters = min(n_centroids, max(len(texts) // _TEXTS_PER_CENTROID, 1))
    next_assignments = np.arange(len(texts)) % n_clusters
    for _ in range(_N_ITERATIONS):
        assignments = next_assignments
        sums = np.zeros((N_BUCKETS, n_clusters), np.float32)
        for (buckets, values), cluster in zip(vectors, assignments):
            sums[buckets, cluster] += values
        norms = np.linalg.norm(sums, axis=0)
        # Leave-one-out similarity: exclude each text from its own cluster's centroid.
        dots = np.array([values @ sums[buckets] for buckets, values in vectors])
        is_member = assignments[:, None] == np.arange(n_clusters)
        cosines = (dots - is_member) / np.sqrt(
            np.maximum(norms**2 + is_member * (1 - 2 * dots), 1e-3)
        )
        next_assignments = cosines.argmax(axis=1)
    scale, power = _fit_distance_power_law(
        [len(text) for text in texts], cosines.max(axis=1)
    )
    centroids = (sums[:, norms > 0] / norms[norms > 0]).T
    return {"centroids": list(centroids), "scale": scale, "power": power}


def _fit_distance_power_law(
    lengths: list[int], cosines: np.ndarray
) -> tuple[float, float]:
    """Fit an outlier-robust power law using the medians of the shorter and longer half of texts."""
    if len(lengths) < 2:
        return np.inf, 0.0
    points = np.log([lengths, _squared_tangent_distance(cosines)])
    shorter, longer = np.array_split(points, 2, axis=1)
    run, rise = np.median(longer, axis=1) - np.median(shorter, axis=1)
    # If lengths are too similar to estimate a slope, use -1, the slope from sampling noise alone.
    power = float(np.clip(rise / run, -1, 0)) if abs(run) > 0.5 else -1.0
    return float(np.exp(np.median(points[1] - power * points[0]))), power


@dataclass(frozen=True)
class Centroids:
    """One column of ``vectors`` per centroid, with its language's name, scale and power."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[tuple[str, float, float]]

    def nearest(self, text: str) -> tuple[str, float, float]:
        """Return the nearest centroid's language, cosine, and actual-to-expected distance ratio."""
        buckets, values = unit_tfidf_vector(text, self.idf)
        cosines = values @ self.vectors[buckets]
        cosine = min(float(cosines.max()), 1.0)
        language, scale, power = self.languages[cosines.argmax()]
        return (
            language,
            cosine,
            float(_squared_tangent_distance(cosine) / (scale * len(text) ** power)),
        )
