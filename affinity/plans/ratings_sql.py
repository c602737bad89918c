"""DuckDB SQL equivalents of the rating queries."""

from affinity.plans.common_sql import parse_decimal_sql
from affinity.plans.stores_sql import CURRENT_CELLS, cell

_MOVIE_ID = """CASE WHEN regexp_full_match(trim(movie_id, ' '), '[0-9]+')
                    THEN try_cast(trim(movie_id, ' ') AS INT) END"""
_IS_VALID = f"trim(user_id, ' ') <> '' AND {_MOVIE_ID} IS NOT NULL AND {parse_decimal_sql('score')} IS NOT NULL"
_RATING = f"CASE WHEN {parse_decimal_sql('score')} = -1 THEN 3 ELSE {parse_decimal_sql('score')} END"
_LINE = """coalesce(user_id, 'null') || ',' || coalesce(movie_id, 'null') || ',' ||
           coalesce(score, 'null')"""

VALID_RATINGS = f"""
    SELECT trim(user_id, ' ') AS user_id, {_MOVIE_ID} AS movie_id, {_RATING} AS rating
    FROM (FROM movie_ratings WHERE {_IS_VALID})"""

FIRST_RATINGS = """
    FROM movie_ratings
    ORDER BY user_id NULLS LAST, movie_id NULLS LAST, score NULLS LAST LIMIT 10"""

RATING_LINES = (
    rf"SELECT regexp_replace({_LINE}, '[\r\n]', ' ', 'g') AS line FROM movie_ratings"
)

USER_INDEX = f"""
    SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INT AS user_no
    FROM ({VALID_RATINGS}) GROUP BY user_id"""

_STATS = """count(*) AS n_ids, avg(id) AS mean_id, stddev_pop(id) AS stdev_id,
            min(id)::BIGINT AS min_id, max(id)::BIGINT AS max_id"""

ID_STATS = f"""
    SELECT 'movie' AS side, {_STATS} FROM (SELECT DISTINCT movie_id AS id FROM ({VALID_RATINGS}))
    UNION ALL
    SELECT 'user', {_STATS} FROM (SELECT user_no AS id FROM ({USER_INDEX}))"""

MOVIE_TITLES = f"""
    SELECT try_cast(row_key AS INT) AS movie_id,
           coalesce({cell("movie", "moviename")}, '') AS title,
           {parse_decimal_sql(cell("movie", "moviescore"))} AS list_score
    FROM ({CURRENT_CELLS})
    WHERE store_name = 'movies' AND regexp_full_match(row_key, '[0-9]+') AND movie_id IS NOT NULL
    GROUP BY row_key
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_key DESC) = 1"""

TITLED_RATINGS = f"""
    WITH titles AS MATERIALIZED ({MOVIE_TITLES})
    SELECT user_id, user_no, movie_id, coalesce(t.title, '') AS title,
           t.title IS NOT NULL AS listed, rating
    FROM ({VALID_RATINGS}) JOIN ({USER_INDEX}) USING (user_id)
    LEFT JOIN titles t USING (movie_id)"""

KEYED_RATINGS = f"""
    SELECT *, {_LINE} AS line, CASE WHEN {_IS_VALID} THEN {_RATING} END AS rating
    FROM (SELECT row_key AS user_id, {cell("userinfo", "movieid")} AS movie_id,
                 {cell("userinfo", "movierank")} AS score
          FROM ({CURRENT_CELLS}) WHERE store_name = 'user_movies' GROUP BY row_key)"""

EXACT_DISTINCT_USERS = f"""
    SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           (SELECT count(*) FROM ({USER_INDEX})) AS all_users
    FROM ({VALID_RATINGS}) GROUP BY movie_id"""

MOVIE_RATING_STATS = f"""
    SELECT {_MOVIE_ID} AS movie_id, count(*) AS n_ratings,
           count(*) FILTER ({parse_decimal_sql("score")} = -1) AS n_unscored, avg({_RATING}) AS mean_rating
    FROM (FROM movie_ratings WHERE {_IS_VALID}) GROUP BY 1"""
