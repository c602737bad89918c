"""Frequent itemset mining over baskets.

When there are few candidate itemsets, Apriori broadcasts them and counts them within each
partition, so only counts are shuffled and popular items cause no skew. When there are too many
candidates, mining falls back to Spark's FP-growth.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from fractions import Fraction
from itertools import chain, combinations, groupby, islice
from typing import NamedTuple

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.splits import TRAIN, random_split
from affinity.kernels.supports import count_supports
from affinity.operators.joins import LookupTable, estimate_total_bytes
from affinity.operators.pairs import pairs_within
from affinity.runtime import (
    Limit,
    broadcast_value,
    cached,
    collect_if_within_limit,
    run_concurrently,
    materialize,
    materialize_with_metrics,
    count_input_splits,
    create_small_dataframe,
)

MAX_CANDIDATES = Limit("itemsets.maxCandidates", 500_000)

# Larger itemsets are counted speculatively to save passes, up to this many candidates per pass.
_WORTH_GUESSING = 5_000
# Minimum count in the sample for an itemset to be treated as likely frequent.
_MIN_HINT_COUNT = 4

Itemset = tuple[int, ...]


class FrequentItemsets(NamedTuple):
    """Mining result: ``sets`` has sorted ``items`` and their ``freq`` among ``n_baskets`` baskets."""

    sets: DataFrame
    n_baskets: int


def parse_items(line: Column) -> Column:
    """Split a space-delimited basket line into distinct, non-empty items."""
    return F.array_distinct(F.array_remove(F.split(line, " "), ""))


def min_support_count(min_support: float, n_baskets: int) -> int:
    """Convert ``min_support`` to a minimum basket count, avoiding floating-point error."""
    if not 0 <= min_support <= 1:
        raise ValueError(f"minimum support must lie between 0 and 1, not {min_support}")
    return max(1, math.ceil(Fraction(str(min_support)) * n_baskets))


def mine(
    baskets: DataFrame, min_support: float, partitions: int | None = None
) -> FrequentItemsets:
    """Find all itemsets with support of at least ``min_support``.

    Each basket's ``items`` must be distinct. ``partitions`` is the minimum number of partitions.
    """
    with _cache_basket_items(baskets, partitions) as cached_baskets:
        return _mine_itemsets(cached_baskets, min_support, likely=set())


def mine_with_sampling(
    baskets: DataFrame, key: str, min_support: float, margin: float, share: float = 0.05
) -> DataFrame:
    """Return ``items`` and ``support`` of frequent itemsets of any size, usually in two passes.

    A fraction ``share`` of baskets, sampled by ``key``, is mined at ``min_support - margin``. The
    resulting itemsets and their immediate supersets are then counted over all baskets in one pass
    (Toivonen, 1996). An itemset missed by the sample costs an extra pass; the result stays exact.
    """
    with _cache_basket_items(
        baskets.filter(random_split(F.col(key), share) == TRAIN)
    ) as sample:
        item_counts, n_sampled = _count_items(sample)
        sample_min_count = max(
            _MIN_HINT_COUNT, min_support_count(max(min_support - margin, 0), n_sampled)
        )
        likely = (
            _mine_apriori(sample, item_counts, sample_min_count, likely=set()) or {}
        )
    itemsets, n_baskets = _mine_itemsets(baskets, min_support, set(likely))
    return itemsets.select(
        "items", F.try_divide("freq", F.lit(n_baskets)).alias("support")
    )


def mine_pairs(basket_items: DataFrame, min_support: float) -> FrequentItemsets:
    """Find frequent items and pairs in materialized, distinct (``basket``, ``item``) rows."""
    counts = basket_items.groupBy("item").agg(F.count("*").alias("freq"))
    n_baskets, (item_counts, (n_bytes,)) = run_concurrently(
        basket_items.sparkSession,
        basket_items.select("basket").distinct().count,
        lambda: materialize_with_metrics(counts, n_bytes=estimate_total_bytes(counts)),
    )
    is_frequent = F.col("freq") >= min_support_count(min_support, n_baskets)
    item_counts = item_counts.filter(is_frequent)
    frequent_basket_items = LookupTable(item_counts, "item", n_bytes=n_bytes).attach(
        basket_items, "left_semi"
    )
    pairs = pairs_within(
        frequent_basket_items.select(
            F.col("basket").alias("owner"), F.col("item").alias("entry")
        )
    )
    pairs = (
        pairs.groupBy("first", "second")
        .agg(F.count("*").alias("freq"))
        .filter(is_frequent)
    )
    itemsets = materialize(
        pairs.select(F.array("first", "second").alias("items"), "freq")
    )
    return FrequentItemsets(
        itemsets.union(item_counts.select(F.array("item"), "freq")), n_baskets
    )


def _cache_basket_items(
    baskets: DataFrame, partitions: int | None = None
) -> AbstractContextManager[DataFrame]:
    """Cache the ``items`` column so it is parsed only once across passes."""
    items = baskets.select("items")
    needs_repartition = partitions and count_input_splits(items) < partitions
    return cached(items.repartition(partitions) if needs_repartition else items)


def _mine_itemsets(
    baskets: DataFrame, min_support: float, likely: set[frozenset]
) -> FrequentItemsets:
    item_counts, n_baskets = _count_items(baskets)
    min_count = min_support_count(min_support, n_baskets)
    support_counts = _mine_apriori(baskets, item_counts, min_count, likely)
    if support_counts is None:
        itemsets = _mine_fp_growth(baskets, min_count)
    else:
        schema = f"items {baskets.schema['items'].dataType.simpleString()}, freq bigint"
        itemsets = create_small_dataframe(
            baskets.sparkSession,
            zip(map(list, support_counts), support_counts.values()),
            schema,
        )
    return FrequentItemsets(
        itemsets.withColumn("items", F.sort_array("items")), n_baskets
    )


def _count_items(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``freq`` of each ``item``, and the number of baskets."""
    # Append a null sentinel to every basket; its count is the number of baskets.
    occurrences = baskets.select(F.explode(F.array_append("items", None)).alias("item"))
    item_counts, (n_baskets,) = materialize_with_metrics(
        occurrences.groupBy("item").agg(F.count("*").alias("freq")),
        n_baskets=F.max("freq"),
    )
    return item_counts.dropna(), n_baskets


def _mine_apriori(
    baskets: DataFrame, item_counts: DataFrame, min_count: int, likely: set[frozenset]
) -> dict[frozenset, int] | None:
    """Mine frequent itemsets with Apriori, returning None as soon as candidates exceed the limit."""
    limit = MAX_CANDIDATES.of(baskets.sparkSession)
    frequent = collect_if_within_limit(
        item_counts.filter(F.col("freq") >= min_count), math.isqrt(2 * limit)
    )
    if frequent is None:
        return None
    items = [row.item for row in frequent]
    item_to_index = {row.item: i for i, row in enumerate(frequent)}
    hints = {
        tuple(sorted(map(item_to_index.get, hint)))
        for hint in likely
        if hint <= item_to_index.keys()
    }
    support_counts, counted = {
        (item_to_index[item],): freq for item, freq in frequent
    }, set()
    while levels := _generate_candidate_levels(
        support_counts.keys() | (hints - counted), counted, limit
    ):
        if len(support_counts) + len(levels[0]) > limit:
            return None
        support_counts |= _count(baskets, items, levels, min_count)
        counted.update(*levels)
    return {
        frozenset(items[index] for index in itemset): freq
        for itemset, freq in support_counts.items()
    }


def _generate_candidate_levels(
    seed_itemsets: set[Itemset], counted: set, limit: int
) -> list[list[Itemset]]:
    """Generate uncounted candidates, by size, whose immediate subsets are all in ``seed_itemsets``.

    Further levels are added speculatively while the total number of candidates stays small.
    """
    by_size = groupby(
        sorted(seed_itemsets, key=lambda itemset: (len(itemset), itemset)), key=len
    )
    levels: list[list[Itemset]] = []

    def try_add_level(subsets: list[Itemset], max_candidates: int) -> bool:
        remaining = max(0, max_candidates - sum(map(len, levels)))
        level = list(
            islice(
                (s for s in _generate_supersets(subsets) if s not in counted),
                remaining + 1,
            )
        )
        if should_add := bool(level) and (len(level) <= remaining or not levels):
            levels.append(level)
        return should_add

    for _, itemsets in by_size:
        try_add_level(list(itemsets), limit)
    while levels and try_add_level(levels[-1], _WORTH_GUESSING):
        pass
    return levels


def _generate_supersets(itemsets: list[Itemset]) -> Iterator[Itemset]:
    """Yield the (k+1)-itemsets whose k-subsets are all in ``itemsets``, which must be sorted."""
    known = set(itemsets)
    for prefix, siblings in groupby(itemsets, key=lambda itemset: itemset[:-1]):
        for suffix in combinations([sibling[-1] for sibling in siblings], 2):
            candidate = prefix + suffix
            if all(
                candidate[:i] + candidate[i + 1 :] in known for i in range(len(prefix))
            ):
                yield candidate


def _count(
    baskets: DataFrame, items: list, levels: list[list[Itemset]], min_count: int
) -> dict[Itemset, int]:
    """Count the candidates in one pass over the baskets and return the frequent ones."""
    broadcast_levels = broadcast_value(
        baskets.sparkSession, [np.array(level) for level in levels]
    )
    partial_counts = baskets.select("items").mapInArrow(
        lambda batches: count_supports(batches, items, broadcast_levels.value),
        "candidate bigint, freq bigint",
    )
    totals = partial_counts.groupBy("candidate").agg(F.sum("freq").alias("freq"))
    frequent = totals.filter(F.col("freq") >= min_count).collect()
    broadcast_levels.unpersist()
    candidates = list(chain.from_iterable(levels))
    return {candidates[index]: freq for index, freq in frequent}


def _mine_fp_growth(baskets: DataFrame, min_count: int) -> DataFrame:
    # FPGrowth uses ceil(minSupport * count), so subtract 0.5 to get exactly min_count.
    min_support = (min_count - 0.5) / baskets.count()
    return materialize(FPGrowth(minSupport=min_support).fit(baskets).freqItemsets)
