"""Movie ratings: validation, user indexing, title lookups and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.parsing import decimal_value, join_fields, id_value, single_line
from affinity.operators import cells
from affinity.operators.checked import ValidationResult, parse_and_validate
from affinity.operators.joins import LookupTable
from affinity.operators.ranking import with_row_index
from affinity.runtime import materialize

# A score of -1 means "watched but not rated" and is mapped to the midpoint of the rating scale.
NO_SCORE = -1.0
NEUTRAL_RATING = 3.0

MOVIE_STORE = "movies"
MOVIE_CELLS = {"title": "movie:moviename", "list_score": "movie:moviescore"}
RATING_STORE = "user_movies"
RATING_CELLS = {"movie_id": "userinfo:movieid", "score": "userinfo:movierank"}

# 2 ** 14 hashes per sketch: exact up to that many users, about 0.8% relative error above it.
_SKETCH_BITS = 14


def validate(raw_df: DataFrame) -> ValidationResult:
    """Parse and validate ratings as ``user_id``, ``movie_id`` and ``rating``, keeping duplicates."""
    valid_df, rejected_df = parse_and_validate(
        raw_df, _rejection_reason, **_parse_fields()
    )
    return ValidationResult(
        valid_df.select("user_id", "movie_id", _score_to_rating(F.col("score"))),
        rejected_df,
    )


def aggregate_movie_ratings(raw_df: DataFrame) -> DataFrame:
    """Compute the count and mean of valid ratings per movie. Supports batch and streaming input."""
    valid_df = parse_and_validate(raw_df, _rejection_reason, **_parse_fields()).valid
    return valid_df.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_if(F.col("score") == NO_SCORE).alias("n_unscored"),
        F.avg(_score_to_rating(F.col("score"))).alias("mean_rating"),
    )


def format_rating_lines(raw_df: DataFrame) -> DataFrame:
    """Format each raw rating as a single ``user,movie,score`` line, without validation."""
    return raw_df.select(single_line(_format_line()).alias("line"))


def index_users(ratings: DataFrame) -> DataFrame:
    """Assign each distinct ``user_id`` a zero-based index ``user_no``, in byte order."""
    indexed_df = with_row_index(
        ratings.select("user_id").distinct(), ["user_id"], "user_no"
    )
    return indexed_df.withColumn("user_no", F.col("user_no").cast("int"))


def compute_id_stats(ratings: DataFrame) -> DataFrame:
    """Compute count, mean, population stddev, min and max of distinct movie ids and user indices."""
    movie_id = F.col("movie_id").cast("bigint")
    movies = ratings.select("movie_id").distinct()
    movie_stats = movies.agg(
        F.lit("movie").alias("side"),
        F.count("*").alias("n_ids"),
        F.avg(movie_id).alias("mean_id"),
        F.stddev_pop(movie_id).alias("stdev_id"),
        F.min(movie_id).alias("min_id"),
        F.max(movie_id).alias("max_id"),
    )
    # User indices run from 0 to n - 1, so the stats can be derived from the count without a sort.
    user_count_df = ratings.agg(F.count_distinct("user_id").alias("n_ids"))
    max_index = F.nullif(F.col("n_ids"), F.lit(0)) - 1
    user_stats = user_count_df.select(
        F.lit("user").alias("side"),
        "n_ids",
        (max_index / 2).alias("mean_id"),
        F.sqrt(max_index * (max_index + 2.0) / 12).alias("stdev_id"),
        (max_index * 0).alias("min_id"),
        max_index.alias("max_id"),
    )
    return movie_stats.unionByName(user_stats)


def get_movie_titles(writes: DataFrame) -> DataFrame:
    """Extract ``movie_id``, ``title`` and ``list_score`` from the keyed movie store's write log.

    If several row keys parse to the same movie id, the last in byte order is used.
    """
    records = cells.to_records(
        cells.get_current_cells(writes, MOVIE_STORE), **MOVIE_CELLS
    )
    valid_df = records.withColumn("movie_id", id_value(F.col("row_key"))).dropna(
        subset="movie_id"
    )
    last_record = F.max_by(F.struct(*MOVIE_CELLS), "row_key").alias("last")
    return (
        valid_df.groupBy("movie_id")
        .agg(last_record)
        .select(
            "movie_id",
            F.coalesce("last.title", F.lit("")).alias("title"),
            decimal_value(F.col("last.list_score")).alias("list_score"),
        )
    )


def title_lookup(writes: DataFrame) -> LookupTable:
    """Build a lookup table from ``movie_id`` to ``title``."""
    return LookupTable(get_movie_titles(writes).select("movie_id", "title"), "movie_id")


def with_titles(df: DataFrame, titles: LookupTable) -> DataFrame:
    """Add ``title`` (empty if ``movie_id`` is unmatched) and a ``listed`` flag for matched rows."""
    joined_df = titles.attach(df, "left")
    return joined_df.withColumn("listed", F.col("title").isNotNull()).fillna(
        {"title": ""}
    )


def get_keyed_ratings(writes: DataFrame) -> DataFrame:
    """Return one record per user from the keyed rating store; ``rating`` is null if invalid."""
    records = cells.to_records(
        cells.get_current_cells(writes, RATING_STORE), **RATING_CELLS
    )
    typed = F.struct(*(value.alias(name) for name, value in _parse_fields().items()))
    return records.withColumnRenamed("row_key", "user_id").select(
        "user_id",
        *RATING_CELLS,
        _format_line().alias("line"),
        F.when(_rejection_reason(typed).isNull(), _score_to_rating(typed.score)).alias(
            "rating"
        ),
    )


def estimate_distinct_users(ratings: DataFrame) -> DataFrame:
    """Count ratings per movie and estimate distinct users, both per movie and overall.

    Only bounded-size theta sketches are shuffled, and they depend only on the set of users.
    """
    sketch = F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("users")
    movie_sketches = materialize(
        ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), sketch)
    )
    total_users_df = movie_sketches.agg(
        F.theta_sketch_estimate(F.theta_union_agg("users", _SKETCH_BITS))
    )
    estimates = {
        "n_users": F.theta_sketch_estimate("users"),
        "all_users": total_users_df.scalar(),
    }
    return movie_sketches.withColumns(estimates).drop("users")


def _parse_fields() -> dict[str, Column]:
    return {
        "user_id": F.trim("user_id"),
        "movie_id": id_value(F.trim("movie_id")),
        "score": decimal_value(F.col("score")),
    }


def _rejection_reason(typed: Column) -> Column:
    return (
        F.when(typed.user_id.isNull() | (typed.user_id == ""), "user id is missing")
        .when(typed.movie_id.isNull(), "movie id is not a 32-bit number")
        .when(typed.score.isNull(), "score is not a number")
    )


def _score_to_rating(score: Column) -> Column:
    return F.when(score == NO_SCORE, NEUTRAL_RATING).otherwise(score).alias("rating")


def _format_line() -> Column:
    return join_fields(F.col("user_id"), F.col("movie_id"), F.col("score"))
