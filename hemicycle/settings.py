"""Default analysis settings. Operators accept overrides for these values."""

from dataclasses import dataclass


@dataclass(frozen=True)
class VocabularyRule:
    """Keep the ``size`` most frequent terms among those found in at most ``max_df`` documents.

    A ``max_df`` below 1 is a fraction of all documents, 1 or more is a document count, and
    ``None`` disables the limit. The bound is inclusive.
    """

    size: int
    max_df: float | None = None

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"A vocabulary needs a positive size, not {self.size}")
        if self.max_df is not None and self.max_df <= 0:
            raise ValueError(f"max_df must be positive, not {self.max_df}")


# Vocabulary settings for each analysis.
TOPIC_VOCABULARY = VocabularyRule(size=8000, max_df=0.2)
KEYWORD_VOCABULARY = VocabularyRule(size=100, max_df=0.3)
CLASSIFIER_VOCABULARY = VocabularyRule(size=5000, max_df=0.5)
CLUSTER_VOCABULARY = VocabularyRule(size=2000, max_df=0.5)
MEMBER_VOCABULARY = VocabularyRule(size=2000, max_df=0.3)
HASH_BUCKETS = 5000

# Cleaning. Only classifiers and clustering drop short tokens.
MIN_DOCUMENT_TOKENS = 2
MIN_MODEL_TOKEN_LENGTH = 3

# Topics and keywords.
N_TOPICS = 10
N_TOPIC_TERMS = 8
KEYWORD_THRESHOLD = 4.0

# Sampling and classification.
SAMPLE_FRACTION = 0.1
TRAIN_FRACTION = 0.75
SVM_PENALTY = 0.1
SVM_ITERATIONS = 10

# Clustering.
N_CLUSTERS = 4
CLUSTER_ITERATIONS = 20
CLUSTER_SEED = 1

# A member who changes party counts as a separate speaker for each party.
SPEAKER = ("member_name", "political_party")

# Archive columns that no model reads.
UNUSED_METADATA = (
    "parliamentary_period",
    "parliamentary_sitting",
    "member_region",
    "member_gender",
)
