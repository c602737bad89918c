"""DuckDB SQL equivalents of the matching queries, using brute-force scoring of all pairs."""

from affinity.plans.keywords_sql import (
    DECLARED_KEYWORDS,
    EXTRACTED_KEYWORDS,
    LOCATED_RECORDS,
    RECORDS,
    extract_keywords_sql,
    finite_or_zero_sql,
)

_UNKNOWN_TIME = "TIMESTAMP '1988-01-01'"
_MICROS_PER_HOUR = 3_600_000_000
_INSIDE = "s2 >= s1 AND e2 <= e1"
_ENDS_LATER = "s1 < s2 AND s2 < e1 AND e1 < e2"
_STARTS_EARLIER = "s2 < s1 AND s1 < e2 AND e2 < e1"
_OLD_RECORD_FILTER = "NOT coalesce(created_at >= TIMESTAMP '2024-06-01', false)"


def _side_records_sql(side: str, predicate: str = "end_time IS NOT NULL") -> str:
    return f"FROM ({RECORDS}) WHERE side = '{side}' AND {predicate}"


def _located_records_sql(side: str) -> str:
    return f"""SELECT side, id, start_time, end_time, place.lat, place.lng
               FROM ({_side_records_sql(side, "true")}) JOIN ({LOCATED_RECORDS}) place USING (side, id)"""


def _scored_pairs_sql(
    subjects_sql: str, candidates_sql: str, keywords_sql: str = DECLARED_KEYWORDS
) -> str:
    """Build SQL for each pair's two keyword similarities, time score ``t`` and proximity ``p``."""
    has_interval = "start_time IS NOT NULL AND end_time IS NOT NULL"
    return f"""
        WITH s AS (
            SELECT side, id, {finite_or_zero_sql("lat")} AS lat1, {finite_or_zero_sql("lng")} AS lng1,
                   epoch_us(CASE WHEN {has_interval} THEN start_time ELSE {_UNKNOWN_TIME} END) AS s1,
                   epoch_us(CASE WHEN {has_interval} THEN end_time ELSE {_UNKNOWN_TIME} END) AS e1
            FROM ({subjects_sql})),
        c AS (
            SELECT side, id, {finite_or_zero_sql("lat")} AS lat2, {finite_or_zero_sql("lng")} AS lng2,
                   epoch_us(coalesce(start_time, {_UNKNOWN_TIME})) AS s2,
                   epoch_us(coalesce(end_time, {_UNKNOWN_TIME})) AS e2
            FROM ({candidates_sql})),
        words AS ({keywords_sql}),
        shared AS (
            SELECT a.id AS subject, b.id AS candidate, count(*)::INT AS n_shared,
                   sum(a.weight * b.weight)::DOUBLE AS dot,
                   sqrt(sum(a.weight * a.weight)) AS norm1, sqrt(sum(b.weight * b.weight)) AS norm2
            FROM (FROM words SEMI JOIN s USING (side, id)) a
            JOIN (FROM words SEMI JOIN c USING (side, id)) b USING (keyword) GROUP BY ALL)
        SELECT s.id AS subject, c.id AS candidate, n_shared, s1, e1, s2, e2,
               lat2 <> 0 AND lng2 <> 0 AS located,
               coalesce(dot / nullif(norm1 * norm2, 0), 0) AS cosine,
               coalesce(dot / nullif(norm1 + norm2, 0), 0) AS sum_form,
               CASE WHEN {_INSIDE} THEN 1
                    WHEN {_ENDS_LATER} THEN ((e1 - s2) // {_MICROS_PER_HOUR}) / ((e2 - s2) / {_MICROS_PER_HOUR})
                    WHEN {_STARTS_EARLIER} THEN ((e2 - s1) // {_MICROS_PER_HOUR}) / ((e1 - s1) / {_MICROS_PER_HOUR})
                    ELSE 0 END AS t,
               CASE WHEN located THEN 1 / (1 + (lat1 - lat2) ** 2 + (lng1 - lng2) ** 2)
                    ELSE 0 END AS p
        FROM s CROSS JOIN c LEFT JOIN shared ON shared.subject = s.id AND shared.candidate = c.id"""


def _ranked_pairs_sql(pairs_sql: str) -> str:
    return f"""
        SELECT subject AS source_id, candidate AS recommend_id, score,
               row_number() OVER (PARTITION BY subject ORDER BY round(score, 9) DESC, candidate)
                   AS match_rank
        FROM (SELECT *, 0.5 * cosine + 0.2 * t + 0.3 * p AS score FROM ({pairs_sql}))
        WHERE round(score, 9) > 0"""


def _top_ten_sql(pairs_sql: str) -> str:
    return f"""SELECT * REPLACE (match_rank::INT AS match_rank) FROM ({_ranked_pairs_sql(pairs_sql)})
               WHERE match_rank <= 10"""


def _match_mode_sql(mode: str, subject_side: str, candidate_side: str) -> str:
    return f"""SELECT source_id, recommend_id, '{mode}' AS match_type, score, match_rank
               FROM ({_top_ten_sql(_scored_pairs_sql(_side_records_sql(subject_side), _side_records_sql(candidate_side)))})"""


def _content_matches_sql(demands_sql: str) -> str:
    top_matches_sql = _top_ten_sql(
        _scored_pairs_sql(
            demands_sql, _located_records_sql("supply"), EXTRACTED_KEYWORDS
        )
    )
    return f"FROM ({top_matches_sql}) best(demand_id, supply_id)"


_ALL_PAIRS = _scored_pairs_sql(
    _side_records_sql("demand", "true"), _side_records_sql("supply", "true")
)

DEMAND_TO_SUPPLY = _match_mode_sql("1", "demand", "supply")
DEMAND_TO_DEMAND = _match_mode_sql("2", "demand", "demand")
SUPPLY_TO_DEMAND = _match_mode_sql("3", "supply", "demand")
SUPPLY_TO_SUPPLY = _match_mode_sql("4", "supply", "supply")
ALL_MODES = f"""{DEMAND_TO_SUPPLY} UNION ALL {DEMAND_TO_DEMAND}
                UNION ALL {SUPPLY_TO_DEMAND} UNION ALL {SUPPLY_TO_SUPPLY}"""

OTHER_DEMANDS = f"""
    SELECT source_id, recommend_id, '2' AS match_type, score, match_rank
    FROM ({_top_ten_sql(f"{_scored_pairs_sql(_side_records_sql('demand'), _side_records_sql('demand'))} WHERE s.id <> c.id")})"""

SCORE_TERMS = f"""
    SELECT best.* EXCLUDE (match_type), cosine AS keyword_score, t AS time_score, p AS place_score
    FROM ({DEMAND_TO_SUPPLY}) best
    JOIN ({_ALL_PAIRS}) ON subject = source_id AND candidate = recommend_id"""

MUTUAL_MATCHES = f"""
    SELECT a.source_id AS demand_id, a.recommend_id AS supply_id, a.score AS demand_score,
           a.match_rank AS demand_rank, b.score AS supply_score, b.match_rank AS supply_rank
    FROM ({DEMAND_TO_SUPPLY}) a
    JOIN ({SUPPLY_TO_DEMAND}) b ON a.source_id = b.recommend_id AND a.recommend_id = b.source_id"""

REFRESHED_MATCHES = f"""
    SELECT source_id, recommend_id, a.score, a.match_rank, b.match_rank AS old_rank
    FROM ({DEMAND_TO_SUPPLY}) a
    LEFT JOIN ({_top_ten_sql(_scored_pairs_sql(_side_records_sql("demand", f"end_time IS NOT NULL AND {_OLD_RECORD_FILTER}"),
                                _side_records_sql("supply", f"end_time IS NOT NULL AND {_OLD_RECORD_FILTER}")))}) b
    USING (source_id, recommend_id)"""

HIGHEST_AND_NINE_LOWEST = f"""
    SELECT *, count(*) OVER (PARTITION BY source_id) AS n_candidates
    FROM ({_ranked_pairs_sql(_scored_pairs_sql(_side_records_sql("demand"), _side_records_sql("supply")))})
    QUALIFY match_rank = 1 OR match_rank > n_candidates - 9"""

KEYWORD_MATCHES = f"""
    SELECT *, (row_number() OVER (PARTITION BY demand_id
                                  ORDER BY cosine DESC, n_shared DESC, supply_id))::INT
                  AS match_rank,
           count(*) OVER (PARTITION BY demand_id) AS n_candidates
    FROM (SELECT subject AS demand_id, candidate AS supply_id, n_shared,
                 round(cosine, 9) AS cosine, round(sum_form, 9) AS sum_form
          FROM ({_ALL_PAIRS}) WHERE n_shared > 0)
    QUALIFY match_rank <= 10"""

TIME_OVERLAPS = f"""
    SELECT id AS demand_id, count(*) FILTER ({_INSIDE}) AS n_inside,
           count(*) FILTER ({_ENDS_LATER}) AS n_ends_later,
           count(*) FILTER ({_STARTS_EARLIER}) AS n_starts_earlier,
           coalesce(sum(t), 0) AS overlap_sum
    FROM talent_demand LEFT JOIN ({_ALL_PAIRS}) ON subject = id GROUP BY ALL"""

NEAREST_SUPPLIES = f"""
    SELECT subject AS demand_id, candidate AS supply_id, p AS proximity,
           (row_number() OVER (PARTITION BY subject ORDER BY round(p, 12) DESC, candidate))::INT
               AS match_rank
    FROM ({_ALL_PAIRS}) WHERE located QUALIFY match_rank <= 10"""

CONTENT_MATCHES = _content_matches_sql(_located_records_sql("demand"))

CONTENT_MATCHES_OF_FIRST_DEMAND = _content_matches_sql(f"""
    SELECT * REPLACE (156.12334::DOUBLE AS lat, 112.3345::DOUBLE AS lng)
    FROM ({_located_records_sql("demand")}) ORDER BY id LIMIT 1""")

DEMAND_SCORE_TOTALS = f"""
    SELECT subject AS demand_id, count(*) AS n_pairs, sum(score) AS score_sum,
           max(score) AS best_score
    FROM (SELECT *, 0.5 * sum_form + 0.2 * t + 0.3 * p AS score
          FROM ({_scored_pairs_sql(_located_records_sql("demand"), _located_records_sql("demand"), extract_keywords_sql(_side_records_sql("demand", "true")))}))
    WHERE score > 0 GROUP BY ALL"""

MATCHES_OF_FIRST_RECORDS = f"""
    FROM ({ALL_MODES}) WHERE source_id = CASE WHEN match_type IN ('1', '2')
        THEN (SELECT min(id) FROM talent_demand WHERE end_time IS NOT NULL)
        ELSE (SELECT min(id) FROM talent_supply WHERE end_time IS NOT NULL) END"""

CONTENT_MATCHES_WITH_LOCATIONS = f"""
    WITH placed AS ({LOCATED_RECORDS})
    SELECT m.*, d.province_name AS demand_province, d.city_name AS demand_city,
           s.province_name AS supply_province, s.city_name AS supply_city
    FROM ({CONTENT_MATCHES}) m
    JOIN placed d ON d.side = 'demand' AND d.id = demand_id
    JOIN placed s ON s.side = 'supply' AND s.id = supply_id"""
