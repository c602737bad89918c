"""Exact top-k matching by keywords, time period and location, without scoring all pairs.

Candidates are partitioned by location and time into shards of bounded size, and a directory gives
an upper bound on a subject's score in each. Each subject probes the shard with the highest bound
first, and further shards only while they can still beat its current top-k threshold. Within a
shard, k-d trees apply the same branch-and-bound pruning.

Results have ``subject_id``, ``candidate_id``, ``score`` and ``rank``. Only positive scores are
kept. Scores are compared after rounding, and ties are broken by the smaller candidate id.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.keywords import empty_keywords
from affinity.functions.numbers import grade
from affinity.functions.scoring import ScoringConfig, match_score
from affinity.kernels.matches import ProfileIndex, best_matches
from affinity.operators import shards
from affinity.operators.directory import ShardDirectory, assign_spatiotemporal_shards
from affinity.operators.profiles import FEATURE_COLUMNS, has_location
from affinity.operators.ranking import top_k_per_group
from affinity.runtime import (
    CountedFrame,
    Limit,
    run_concurrently,
    materialize,
    materialize_counting,
    materialize_with_metrics,
    create_small_dataframe,
    repartition_small_scan,
)

ENTRIES_PER_SHARD = Limit("search.entriesPerShard", 400_000)

TOP_K = 10
PROXIMITY_SCORING = ScoringConfig(
    keywords=0.0, time=0.0, place=1.0, decimals=12, positive_only=False
)


class CandidateIndex:
    """Reusable index of candidate profiles for top-``k`` searches."""

    def __init__(self, candidates: DataFrame, k: int = TOP_K):
        self.spark, self.k = candidates.sparkSession, k
        # Among candidates with identical features, only the k smallest ids can reach the top k.
        eligible = top_k_per_group(candidates, FEATURE_COLUMNS, ["id"], k, "copy").drop(
            "copy"
        )
        # A task's index holds one global entry per candidate, plus one for each of its keywords.
        eligible, (n_eligible, n_entries) = materialize_with_metrics(
            eligible, n_contenders=F.count("*"), n_entries=F.sum(1 + F.size("keywords"))
        )
        n_shards = max(
            math.ceil(n_eligible / shards.ROWS_PER_SHARD.of(self.spark)),
            math.ceil(n_entries / ENTRIES_PER_SHARD.of(self.spark)),
        )
        if n_shards <= 1:
            self._shards = eligible.withColumn("shard", F.lit(0))
            self._directory = None
        else:
            self._shards = assign_spatiotemporal_shards(eligible, n_shards)
            self._directory = ShardDirectory(self._shards, n_shards)

    def search(
        self,
        subjects: CountedFrame,
        scoring: ScoringConfig = ScoringConfig(),
        slack: int = 0,
    ) -> DataFrame:
        """Return the top matches for each subject profile.

        A search stops once it has ``k`` matches and all but the last ``slack`` are known to be exact.
        """
        if min(scoring) < 0:
            raise ValueError(f"weights must not be negative: {scoring}")
        kernel = partial(best_matches, scoring=scoring, k=self.k, slack=slack)
        if self._directory:
            return self._search_in_waves(
                repartition_small_scan(subjects.rows), scoring, kernel, slack
            )
        probes = subjects.rows.withColumns(
            {"shard": F.lit(0), "floor": F.lit(scoring.least_grade)}
        )
        return self._scan(probes, kernel, {0: subjects.n_rows})

    def _search_in_waves(
        self,
        subjects: DataFrame,
        scoring: ScoringConfig,
        kernel: shards.Kernel,
        slack: int,
    ) -> DataFrame:
        """Search best-first: each round expands a subject's top nodes and scans its top shards."""
        root = {"level": F.lit(self._directory.height), "node": F.lit(0)}
        frontier = self._directory.children(subjects.withColumns(root), scoring)
        matches = create_small_dataframe(
            self.spark, [], shards.ranked_schema(subjects, self._shards)
        )
        batch_size, is_shard = 1, F.col("level") == 0
        while True:
            in_batch = F.col("turn") <= batch_size
            thresholds = shards.get_top_k_thresholds(
                matches, self.k, scoring.decimals, slack
            )
            frontier, (n_open, n_visits) = materialize_with_metrics(
                _prune_frontier(frontier, thresholds, scoring),
                n_open=F.count("*"),
                n_visits=F.count_if(in_batch & is_shard),
            )
            batch = (
                frontier.filter(in_batch)
                .select("id", "level", "node", "floor")
                .join(subjects, "id")
            )
            if n_visits:
                probe_counts = dict(
                    frontier.filter(in_batch & is_shard)
                    .groupBy("node")
                    .count()
                    .collect()
                )
                probes = batch.filter(is_shard).withColumnRenamed("node", "shard")
                matches = matches.unionByName(self._scan(probes, kernel, probe_counts))
                matches = materialize(
                    shards.merge_top_k(matches, self.k, scoring.decimals)
                )
                batch_size *= shards.WAVE_GROWTH
            if n_visits == n_open:
                return matches
            children = self._directory.children(batch.filter(~is_shard), scoring)
            frontier = (
                frontier.filter(~in_batch)
                .select(*children.columns)
                .unionByName(children)
            )

    def _scan(
        self, probes: DataFrame, kernel: shards.Kernel, probe_counts: dict[int, int]
    ) -> DataFrame:
        schema = shards.ranked_schema(probes, self._shards)
        return shards.scan_shards(
            probes, self._shards, kernel, schema, probe_counts, self.k, ProfileIndex
        )


def top_matches(
    subjects: DataFrame,
    candidates: DataFrame,
    scoring: ScoringConfig = ScoringConfig(),
    k: int = TOP_K,
    include_self: bool = True,
    slack: int = 0,
) -> DataFrame:
    """Return the top ``k`` candidates per subject, optionally excluding self-matches by id."""
    index, counted_subjects = run_concurrently(
        subjects.sparkSession,
        partial(CandidateIndex, candidates, k if include_self else k + 1),
        partial(materialize_counting, subjects),
    )
    matches = index.search(counted_subjects, scoring, slack)
    if include_self:
        return matches
    non_self_matches = matches.filter(F.col("subject_id") != F.col("candidate_id"))
    return shards.merge_top_k(non_self_matches, k, scoring.decimals)


def nearest(subjects: DataFrame, candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each subject's ``k`` nearest candidates with a known location, scored by proximity."""
    neutral_features = {
        "keywords": empty_keywords(),
        "starts": F.lit(0),
        "ends": F.lit(0),
    }
    geolocated = candidates.filter(has_location()).withColumns(neutral_features)
    return top_matches(
        subjects.withColumns(neutral_features), geolocated, PROXIMITY_SCORING, k
    )


def match_one(
    subject: DataFrame,
    candidates: DataFrame,
    scoring: ScoringConfig = ScoringConfig(),
    k: int = TOP_K,
) -> DataFrame:
    """Return a single subject's top matches using one scan, which is cheaper than indexing."""
    pairs = candidates.select(
        subject.select(F.struct("*")).scalar().alias("subject"),
        F.struct("*").alias("candidate"),
    )
    scored = pairs.select(
        F.col("subject.id").alias("subject_id"),
        F.col("candidate.id").alias("candidate_id"),
        match_score(F.col("subject"), F.col("candidate"), scoring).alias("score"),
    )
    top_k = shards.merge_top_k(scored, k, scoring.decimals)
    return top_k.filter(grade(F.col("score"), scoring.decimals) >= scoring.least_grade)


def _prune_frontier(
    frontier: DataFrame, thresholds: DataFrame, scoring: ScoringConfig
) -> DataFrame:
    """Keep nodes that can beat their subject's top-k threshold, ranked best-first in ``turn``."""
    with_thresholds = frontier.join(thresholds, "id", "left").fillna(
        {"floor": scoring.least_grade}
    )
    upper_bound = F.col("reach")
    threshold = F.col("floor")
    wins_tie = F.col("last_id").isNull() | (F.col("first_id") < F.col("last_id"))
    window = Window.partitionBy("id").orderBy(
        upper_bound.desc(), "first_id", "level", "node"
    )
    eligible = with_thresholds.filter(
        (upper_bound > threshold) | ((upper_bound == threshold) & wins_tie)
    )
    return eligible.withColumn("turn", F.row_number().over(window))
