"""DuckDB SQL equivalents of the recommendation queries that need no trained model."""

from affinity.plans.ratings_sql import MOVIE_TITLES, VALID_RATINGS

_VIEWING_CTES = f"""
    viewings AS (SELECT DISTINCT user_id, movie_id FROM ({VALID_RATINGS})),
    audiences AS (SELECT movie_id, count(*) AS n FROM viewings GROUP BY ALL),
    users AS (SELECT DISTINCT user_id FROM viewings),
    titles AS ({MOVIE_TITLES})"""

POPULAR_UNSEEN = f"""
    WITH {_VIEWING_CTES},
    chart AS (SELECT movie_id, movie_id || ':' || title AS entry,
                     row_number() OVER (ORDER BY coalesce(n, 0) DESC, movie_id) AS place
              FROM titles LEFT JOIN audiences USING (movie_id)),
    offers AS (SELECT user_id, min_by(entry, place, 5) AS best
               FROM (FROM users, chart) ANTI JOIN viewings USING (user_id, movie_id) GROUP BY ALL)
    SELECT user_id, best[1] AS movies1, best[2] AS movies2, best[3] AS movies3,
           best[4] AS movies4, best[5] AS movies5
    FROM users LEFT JOIN offers USING (user_id)"""

COWATCH_RULES = f"""
    WITH {_VIEWING_CTES},
    pairs AS (SELECT a.movie_id, b.movie_id AS also_movie_id, count(*) AS n_users
              FROM viewings a JOIN viewings b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
              GROUP BY ALL HAVING 100 * n_users >= (SELECT count(*) FROM users))
    SELECT p.movie_id, also_movie_id, coalesce(t.title, '') AS title,
           coalesce(u.title, '') AS also_title, n_users, n_users / a.n AS confidence,
           confidence / (b.n / (SELECT count(*) FROM users)) AS lift
    FROM pairs p
    JOIN audiences a ON a.movie_id = p.movie_id JOIN audiences b ON b.movie_id = also_movie_id
    LEFT JOIN titles t ON t.movie_id = p.movie_id LEFT JOIN titles u ON u.movie_id = also_movie_id
    WHERE 4 * n_users >= a.n"""

SIMILAR_MOVIES = f"""
    WITH means AS (SELECT user_id, movie_id, avg(rating) AS x FROM ({VALID_RATINGS}) GROUP BY ALL),
    titles AS ({MOVIE_TITLES}),
    normed AS (SELECT *, sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS norm FROM means),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
               coalesce(sum(a.x * b.x) / nullif(max(a.norm * b.norm), 0), 0) AS similarity
        FROM normed a JOIN normed b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL)
    SELECT p.movie_id, similar_movie_id, coalesce(title, '') AS similar_title, n_common, similarity,
           (row_number() OVER (PARTITION BY p.movie_id
                               ORDER BY round(similarity, 9) DESC, similar_movie_id))::INT
               AS similar_rank
    FROM pairs p LEFT JOIN titles t ON t.movie_id = similar_movie_id
    QUALIFY similar_rank <= 10"""
