"""DuckDB SQL equivalents of the article queries."""

from affinity.plans.common_sql import parse_decimal_sql, tfidf

_LABELLED = f"SELECT *, {parse_decimal_sql('type_code')} AS label FROM articles WHERE label IS NOT NULL"
_TRAIN_FILTER = "('0x' || md5(id)[:2])::INT < 154"


def _model(training_sql: str) -> str:
    return f"""
        training AS ({training_sql}),
        weights AS (SELECT label, term, sum(tfidf) AS weight, max(df) AS df
                    FROM ({tfidf("FROM training", "id, label", "content")}) GROUP BY ALL),
        vocabulary AS (SELECT term, ln(((SELECT count(*) FROM training) + 1) / (max(df) + 1)) AS idf
                       FROM weights GROUP BY term),
        classes AS (
            SELECT label, ln((n + 1) / (sum(n + 1) OVER ())) AS log_prior,
                   coalesce(total, 0) + (SELECT count(*) FROM vocabulary) AS divisor
            FROM (SELECT label, count(*) AS n FROM training GROUP BY ALL)
            LEFT JOIN (SELECT label, sum(weight) AS total FROM weights GROUP BY ALL)
            USING (label))"""


def _predictions_sql(
    training_sql: str, documents_sql: str, feature_expr: str = "tf * idf"
) -> str:
    return f"""
        WITH {_model(training_sql)},
        evidence AS (
            SELECT id, label, sum({feature_expr} * ln((coalesce(weight, 0) + 1) / divisor)) AS total
            FROM (FROM ({tfidf(documents_sql, "id", "content")}) JOIN vocabulary USING (term),
                       classes)
            LEFT JOIN weights USING (label, term) GROUP BY ALL)
        SELECT id, label AS predicted_label, log_prior + coalesce(total, 0) AS log_score
        FROM (FROM (SELECT id FROM ({documents_sql})), classes) LEFT JOIN evidence USING (id, label)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(log_score, 6) DESC, label) = 1"""


TERM_WEIGHTS = tfidf("FROM articles", "id", "content")

TERM_MODEL = f"""
    WITH {_model(_LABELLED)}
    SELECT label, term, weight, ln((weight + 1) / divisor) AS log_likelihood, log_prior
    FROM weights JOIN classes USING (label)"""

TERM_PREDICTIONS = f"""
    SELECT id, type_code, predicted_label, log_score
    FROM articles LEFT JOIN ({_predictions_sql(_LABELLED, "FROM articles")}) USING (id)"""

REWEIGHTED_PREDICTIONS = f"""
    SELECT id, type_code, predicted_label, log_score
    FROM articles LEFT JOIN ({_predictions_sql(_LABELLED, "FROM articles", "tfidf")}) USING (id)"""

HOLDOUT_CONFUSION = f"""
    SELECT *, n_articles / sum(n_articles) OVER (PARTITION BY label) AS class_share,
           sum(n_articles * (label <> predicted_label)::INT) OVER () / sum(n_articles) OVER ()
               AS error_rate
    FROM (SELECT label, predicted_label, count(*) AS n_articles
          FROM ({_predictions_sql(f"{_LABELLED} AND {_TRAIN_FILTER}", f"{_LABELLED} AND NOT {_TRAIN_FILTER}")})
          JOIN ({_LABELLED}) USING (id) GROUP BY ALL)"""
