"""Model-free movie recommenders and the wide output format shared by all recommenders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.numbers import grade, is_finite, safe_divide
from affinity.operators import itemsets, rules
from affinity.operators.joins import LookupTable, estimate_total_bytes
from affinity.operators.pairs import pairs_within
from affinity.operators.ranking import top_k_per_group, with_row_index
from affinity.operators.ratings import with_titles
from affinity.runtime import materialize, materialize_with_metrics

N_RECOMMENDATIONS = 5
RECOMMENDATION_COLUMNS = [f"movies{rank}" for rank in range(1, N_RECOMMENDATIONS + 1)]

# A shortlist of this many popular movies contains enough unseen ones for nearly every user.
_SHORTLIST_SIZE = 100
_DECIMALS = 9


def pivot_recommendations(ranked: DataFrame) -> DataFrame:
    """Pivot to one row per user, with ``id:title`` in ``movies1`` to ``movies5`` and ``best_score``.

    ``ranked`` has ``user_id``, ``rank``, ``movie_id``, ``title`` and ``score``. Columns for missing
    ranks are null.
    """
    entry = F.concat_ws(":", "movie_id", "title")
    rank_columns = (
        F.max(F.when(F.col("rank") == rank, entry)).alias(name)
        for rank, name in enumerate(RECOMMENDATION_COLUMNS, start=1)
    )
    return ranked.groupBy("user_id").agg(
        *rank_columns, F.max("score").alias("best_score")
    )


def recommend_popular_unseen(
    ratings: DataFrame, titles: DataFrame, k: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the ``k`` most-viewed movies in ``titles`` that each user has not rated.

    A user who has seen n of the top n + k movies has k unseen ones among them, so only that many
    candidates are generated, avoiding a cross join with the catalogue. A user who has seen every
    movie gets one row with a null movie.
    """
    views = materialize(ratings.select("user_id", "movie_id").distinct())
    catalogue = titles.select("movie_id", "title")
    viewer_counts = catalogue.join(
        views.groupBy("movie_id").count(), "movie_id", "left"
    )
    ranked_movies = with_row_index(
        viewer_counts, [F.desc_nulls_last("count"), "movie_id"], "place"
    )
    ranked_movies, (n_movies, n_bytes) = materialize_with_metrics(
        ranked_movies,
        n_movies=F.count("*"),
        n_bytes=estimate_total_bytes(ranked_movies),
    )
    rank_lookup = LookupTable(
        ranked_movies.select("movie_id", "place"), "movie_id", n_bytes=n_bytes
    )
    seen = rank_lookup.attach(views, "left")

    n_seen_in_shortlist = F.count_if(F.col("place") < _SHORTLIST_SIZE)
    max_skipped = F.when(
        n_seen_in_shortlist + k <= _SHORTLIST_SIZE, n_seen_in_shortlist
    ).otherwise(F.count("place"))
    candidate_limit = F.least(max_skipped + k, F.lit(n_movies)).alias("reach")
    candidate_limit, (max_limit,) = materialize_with_metrics(
        seen.groupBy("user_id").agg(candidate_limit), farthest=F.max("reach")
    )
    candidates = candidate_limit.select(
        "user_id", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)).alias("place")
    )
    unseen = candidates.join(
        seen.filter(F.col("place") < max_limit), ["user_id", "place"], "left_anti"
    )
    top_k = top_k_per_group(unseen, ["user_id"], ["place"], k, "rank")
    recommendations = (
        LookupTable(ranked_movies, "place", n_bytes=n_bytes)
        .attach(top_k)
        .drop("place", "count")
    )
    return candidate_limit.select("user_id").join(recommendations, "user_id", "left")


def mine_cowatch_rules(
    ratings: DataFrame,
    titles: LookupTable,
    min_support: float = 0.01,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine pairwise association rules of the form 'users who watched X also watched Y'."""
    views = materialize(
        ratings.select("user_id", "movie_id").distinct().toDF("basket", "item")
    )
    frequent_itemsets = itemsets.mine_pairs(views, min_support)
    pair_rules = rules.generate_rules(frequent_itemsets, min_confidence).select(
        F.col("antecedent")[0].alias("first_id"),
        F.col("consequent").alias("movie_id"),
        F.col("freq").alias("n_users"),
        "confidence",
        "lift",
    )
    renames = {
        "movie_id": "also_movie_id",
        "title": "also_title",
        "first_id": "movie_id",
    }
    enriched_rules = with_titles(
        with_titles(pair_rules, titles).withColumnsRenamed(renames), titles
    )
    return enriched_rules.select(
        "movie_id",
        "also_movie_id",
        "title",
        "also_title",
        "n_users",
        "confidence",
        "lift",
    )


def similar_movies(ratings: DataFrame, titles: LookupTable, k: int = 10) -> DataFrame:
    """Return each movie's ``k`` most similar movies among those with a user in common.

    ``similarity`` is the cosine similarity of the per-user mean ratings, with missing ratings as 0.
    ``n_common`` counts the users who rated both. Ties are broken by the smaller id.
    """
    mean_ratings = materialize(
        ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("mean"))
    )
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("subject", "movie_id")
    order_by = [grade(F.col("similarity"), _DECIMALS).desc(), "movie_id"]
    directed_pairs = _compute_cosine_similarities(mean_ratings).select(
        both_directions, "n_common", "similarity"
    )
    top_k = with_titles(
        top_k_per_group(directed_pairs, ["subject"], order_by, k, "similar_rank"),
        titles,
    )
    return top_k.select(
        F.col("subject").alias("movie_id"),
        F.col("movie_id").alias("similar_movie_id"),
        F.col("title").alias("similar_title"),
        *("n_common", "similarity", "similar_rank"),
    )


def _compute_cosine_similarities(mean_ratings: DataFrame) -> DataFrame:
    """Compute ``n_common`` and ``similarity`` for each pair of co-rated movies ``a`` and ``b``.

    Products of raw ratings have few digits and produce much less shuffle data than normalized ones.
    Normalization therefore follows aggregation, unless the norms table is too large to broadcast.
    """
    norm = F.col("norm")
    similarity = F.col("similarity")
    norms = mean_ratings.groupBy("movie_id").agg(
        F.sqrt(F.sum(F.pow("mean", 2))).alias("norm")
    )
    norms = LookupTable(norms, "movie_id")
    pre_agg_divisor = F.when(is_finite(norm), 1.0) if norms.fits_broadcast else norm
    entry = F.struct(
        "movie_id", safe_divide(F.col("mean"), pre_agg_divisor).alias("weight")
    )
    pairs = pairs_within(
        norms.attach(mean_ratings).select("user_id", entry).toDF("owner", "entry")
    )
    pair_keys = F.col("first.movie_id").alias("a"), F.col("second.movie_id").alias("b")
    similarities = pairs.groupBy(*pair_keys).agg(
        F.count("*").alias("n_common"),
        F.sum(F.col("first.weight") * F.col("second.weight")).alias("similarity"),
    )
    if norms.fits_broadcast:
        for side in ("a", "b"):
            similarities = norms.attach(
                similarities.withColumn("movie_id", F.col(side))
            )
            similarities = similarities.withColumn(
                "similarity", safe_divide(similarity, norm)
            ).drop("movie_id", "norm")
    return similarities
