"""DuckDB SQL equivalents of the naive Bayes analyses in :mod:`hemicycle.plans.classification`."""

from hemicycle.plans.common_sql import FOCUS_SPEECHES, documents, hash_bucket, tfidf

_IS_TRAINING = f"{hash_bucket('split')} < 7500"
_HOLDOUT_SPLIT = (
    f"SELECT *, 0 AS part, true AS fitted, {_IS_TRAINING} AS trained FROM documents"
)


def naive_bayes(source: str = FOCUS_SPEECHES, roles: str = _HOLDOUT_SPLIT) -> str:
    """Build CTEs for ``priors``, ``likelihoods`` and ``predictions`` on non-training documents.

    ``roles`` is a query that adds three columns to the documents: ``part`` (the model they belong
    to), ``fitted`` (used to fit its vocabulary) and ``trained`` (included in its training set).
    """
    return f"""{documents(source, 3)},
examples AS ({roles}),
{tfidf(5000, 50, unit="speech_id", part="part", source="examples", fitted="fitted")},
parties AS (
    SELECT part, political_party AS party, count(*) AS n_documents,
        count(*) FILTER (trained) AS n_train
    FROM examples GROUP BY ALL HAVING n_train > 0
),
priors AS (
    SELECT *, ln((n_train + 1) / sum(n_train + 1) OVER (PARTITION BY part)) AS log_prior
    FROM parties
),
masses AS (
    SELECT e.part, political_party AS party, term, sum(tfidf) AS mass
    FROM examples e JOIN weights w ON w.part = e.part AND w.unit = e.speech_id
    WHERE trained GROUP BY ALL
),
likelihoods AS (
    SELECT part, party, term, term_id, n_train, log_prior, coalesce(mass, 0) + 1 AS smoothed,
        ln(smoothed / sum(smoothed) OVER (PARTITION BY part, party)) AS log_likelihood
    FROM priors JOIN vocabulary USING (part) LEFT JOIN masses USING (part, party, term)
),
evidence AS (
    SELECT part, unit AS speech_id, party, sum(tfidf * log_likelihood) AS evidence
    FROM weights JOIN likelihoods USING (part, term) GROUP BY ALL
),
scores AS (
    SELECT part, speech_id, member_name, political_party, party, n_documents,
        log_prior + coalesce(evidence, 0) AS score,
        exp(score - max(score) OVER (PARTITION BY part, speech_id)) AS odds
    FROM examples LEFT JOIN priors USING (part) LEFT JOIN evidence USING (part, speech_id, party)
    WHERE NOT trained
),
predictions AS (
    SELECT part, speech_id, member_name, political_party, party AS predicted_party,
        1 / sum(odds) OVER (PARTITION BY part, speech_id) AS probability
    FROM scores
    QUALIFY row_number() OVER (
        PARTITION BY part, speech_id ORDER BY round(score, 10) DESC, n_documents DESC, party) = 1
)"""


_PARTY_COUNTS = """
party_counts AS (
    SELECT part, political_party, sum(actual)::BIGINT AS n_actual,
        sum(1 - actual)::BIGINT AS n_predicted, count(*) FILTER (correct) AS n_correct,
        2 * n_correct / (n_actual + n_predicted) AS f1
    FROM (
        SELECT part, political_party, 1 AS actual, political_party = predicted_party AS correct
        FROM predictions
        UNION ALL SELECT part, predicted_party, 0, false FROM predictions
    ) GROUP BY part, political_party
)"""

_MODEL_SCORES = f"""{_PARTY_COUNTS},
model_scores AS (
    SELECT part, n_train, sum(n_actual)::BIGINT AS n_test, sum(n_correct) / n_test AS accuracy,
        sum(f1 * n_actual) / n_test AS weighted_f1, max(n_actual) / n_test AS majority_share
    FROM party_counts
    JOIN (SELECT part, sum(n_train)::BIGINT AS n_train FROM priors GROUP BY part) USING (part)
    GROUP BY part, n_train
)"""

_ALL_TRAIN_SPLIT = "SELECT *, 0 AS part, true AS fitted, true AS trained FROM documents"

_LEAK_FREE_SPLIT = f"""
    SELECT *, 0 AS part, {_IS_TRAINING} AS trained, trained AS fitted FROM documents"""

_CROSS_VALIDATION_SPLIT = f"""
    SELECT *, {hash_bucket("split")} // 2500 <> part AS trained, trained AS fitted
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS part FROM documents)"""

_PER_PERIOD_SPLIT = f"""
    SELECT *, parliamentary_period AS part, true AS fitted, {_IS_TRAINING} AS trained
    FROM documents WHERE parliamentary_period IS NOT NULL"""

_ALL_PARTIES_SPLIT = f"""
    SELECT *, 0 AS part, fitted AND {_IS_TRAINING} AS trained
    FROM (SELECT *, coalesce(political_party IN (FROM focus_parties), false) AS fitted
          FROM documents)"""

NAIVE_BAYES_PARTY_PREDICTIONS = f"""
WITH {naive_bayes()}
SELECT speech_id, political_party, predicted_party, probability
FROM predictions WHERE predicted_party IS NOT NULL"""

NAIVE_BAYES_MODEL = f"""
WITH {naive_bayes()}
SELECT party AS political_party, term, n_train, log_prior, log_likelihood FROM likelihoods"""

PARTY_TELLING_TERMS = f"""
WITH {naive_bayes(roles=_ALL_TRAIN_SPLIT)},
leads AS (
    SELECT party, term, term_id, log_likelihood - max(log_likelihood) OVER (
        PARTITION BY term ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        EXCLUDE CURRENT ROW) AS lead
    FROM likelihoods
)
SELECT party AS political_party,
    (row_number() OVER (PARTITION BY party ORDER BY round(lead, 6) DESC, term_id))::INT AS rank,
    term, lead
FROM leads WHERE lead IS NOT NULL QUALIFY rank <= 20"""

NAIVE_BAYES_CONFUSION = f"""
WITH {naive_bayes()},
cells AS (
    SELECT political_party, unnest((SELECT list(political_party) FROM focus_parties)) AS guess
    FROM focus_parties
)
SELECT political_party, guess AS predicted_party,
    count(*) FILTER (predictions.predicted_party = guess) AS n_documents,
    n_documents / nullif(count(speech_id), 0) AS share
FROM cells LEFT JOIN predictions USING (political_party) GROUP BY political_party, guess"""

LEAK_FREE_PARTY_REPORT = f"""
WITH {naive_bayes(roles=_LEAK_FREE_SPLIT)}, {_PARTY_COUNTS}
SELECT political_party, coalesce(c.n_actual, 0) AS n_actual,
    coalesce(c.n_predicted, 0) AS n_predicted, coalesce(c.n_correct, 0) AS n_correct,
    coalesce(c.n_correct / nullif(c.n_predicted, 0), 0) AS precision,
    coalesce(c.n_correct / nullif(c.n_actual, 0), 0) AS recall, coalesce(c.f1, 0) AS f1
FROM focus_parties LEFT JOIN party_counts c USING (political_party)"""

NAIVE_BAYES_CROSS_VALIDATION = f"""
WITH {naive_bayes(roles=_CROSS_VALIDATION_SPLIT)}, {_MODEL_SCORES}
SELECT part AS fold, * EXCLUDE (part, majority_share) FROM model_scores"""

PERIOD_PARTY_PREDICTABILITY = f"""
WITH {naive_bayes(roles=_PER_PERIOD_SPLIT)}, {_MODEL_SCORES}
SELECT part AS parliamentary_period, * EXCLUDE (part) FROM model_scores"""

MEMBER_PARTY_ALIGNMENT = f"""
WITH {naive_bayes("speeches", _ALL_PARTIES_SPLIT)}
SELECT member_name, political_party, predicted_party, count(*) AS n_speeches,
    count(*) / sum(count(*)) OVER (PARTITION BY member_name, political_party) AS share
FROM predictions WHERE predicted_party IS NOT NULL
GROUP BY member_name, political_party, predicted_party"""
