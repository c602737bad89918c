"""Mix sources to target weights with pivotal dependent rounding, using only DataFrame functions.

Upsampling a source by 2.4 includes each document twice, plus a third copy with probability 0.4.
Sampling those extra copies independently would miss the target by many documents. The pivotal
method (Deville and Tillé, 1998) instead pairs two undecided documents and randomly transfers
expected word count between them until one is decided. This preserves their inclusion probabilities
and their combined word count, so each source ends within half a document of its target.
"""

import math
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.binding import let, once
from affinity.functions.numbers import double_array, safe_divide
from affinity.llm.rows import document_key, keyed, text_or_empty
from affinity.operators.joins import LookupTable, estimate_total_bytes
from affinity.operators.ranking import with_row_index
from affinity.runtime import materialize, materialize_with_metrics

WeightFn = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FAN_IN = 64
_REPEAT_BATCH_SIZE = 10_000


def round_robin_weights(*weights: float) -> WeightFn:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_index(sources, [F.col("source").asc_nulls_last()], "place")
        weight = F.get(
            double_array(weights), (F.col("place") % len(weights)).cast("int")
        )
        return ranked.withColumn("weight", weight).drop("place")

    return assign_weights


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.map_from_arrays(F.lit(list(weights)), double_array(weights.values()))
    weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(float(default))
    )
    return lambda sources: sources.withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample, independent of partitioning.

    Sizes are word counts. A budget of ``share`` times the corpus size is split across sources by
    weight. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources.

    The plan has ``key``, ``size``, ``source_size``, ``target`` and ``copies``. Rows with the same
    id, text and source are grouped into one entry and counted in ``repeats``; ``n_favoured`` of
    them get one extra copy. Null sources and ids are treated as regular values. Null or blank text
    has size 0 and is never sampled. Other columns are ignored, and empty input gives an empty plan.
    """
    size = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(_mix_key().alias("key"), size.alias("size"))
    entries = materialize(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("repeats"))
    )
    n_words = F.col("size") * F.col("repeats")

    source_totals = entries.groupBy("key.source").agg(
        F.sum(n_words).alias("source_size"),
        F.ceil(F.count("*") / _FAN_IN).alias("leaves"),
    )
    sources, (corpus_size, max_leaves) = materialize_with_metrics(
        weight_fn(source_totals),
        corpus_size=F.sum("source_size"),
        most_leaves=F.max("leaves"),
    )
    targets = _with_targets(sources, share * corpus_size, max_copies)
    targets = targets.withColumn("origin", F.struct("source")).drop("source")
    entries = LookupTable(targets, "origin").attach(
        entries.withColumn("origin", F.struct("key.source"))
    )

    rate = F.when(
        n_words > 0, safe_divide(F.col("target"), F.col("source_size"))
    ).otherwise(0.0)
    expected_copies = rate * F.col("repeats")
    base_copies = F.floor(expected_copies).alias("certain")
    key_hash = F.xxhash64("key", F.lit(seed))
    candidates = entries.select(
        F.pmod(key_hash, F.col("leaves")).alias("node"),
        key_hash.alias("lot"),
        F.struct("key", "size", "repeats", "source_size", "target", base_copies).alias(
            "entry"
        ),
        F.col("size").cast("double").alias("room"),
        (F.col("size") * (expected_copies - F.floor(expected_copies))).alias("mass"),
    )
    extra_copy = ((F.col("mass") > 0) & (2 * F.col("mass") >= F.col("room"))).cast(
        "int"
    )
    total_copies = F.col("entry.certain") + extra_copy
    repeats = F.col("entry.repeats")
    copies = F.floor(total_copies / repeats).cast("int")
    n_extra_copies = total_copies % repeats
    plan = _tree_reduce(candidates, max_leaves).select(
        "entry.*", copies.alias("copies"), n_extra_copies.alias("n_favoured")
    )
    return plan.drop("certain")


def count_sampled_words(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, with the sampled word count in ``taken``."""
    last, first = F.col("repeats") - 1, F.col("first")
    df = plan.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last, F.lit(_REPEAT_BATCH_SIZE)))
    )
    batch = F.sequence(first, F.least(last, first + _REPEAT_BATCH_SIZE - 1))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    df = df.withColumn("repeat", F.explode(batch)).withColumn(
        "copies", _count_copies(F.col("repeat"))
    )
    return df.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "key.source",
        "copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to the plan, numbering its copies from 1 in ``copy_no``.

    An existing ``copy_no`` is overwritten and all other columns are preserved. Among rows with the
    same key, a hash of the full row determines which ones get an extra copy.
    """
    sampled = plan.filter("copies + n_favoured > 0").select(
        "key", "copies", "n_favoured"
    )
    sampled, (n_bytes, n_extra_copies) = materialize_with_metrics(
        sampled, n_bytes=estimate_total_bytes(sampled), n_favoured=F.sum("n_favoured")
    )
    df = LookupTable(sampled, "key", n_bytes=n_bytes).attach(keyed(docs, _mix_key()))
    if n_extra_copies:
        df = df.filter("n_favoured = 0").union(
            _assign_duplicate_copies(df.filter("n_favoured > 0"))
        )
    copy_no = F.explode(F.sequence(F.lit(1), F.col("copies")))
    df = df.filter("copies > 0").withColumn("copy_no", copy_no)
    numbered_row = F.col("row").withField("copy_no", F.col("copy_no"))
    return df.select(numbered_row.alias("row")).select("row.*")


def _count_copies(duplicate_index: Column) -> Column:
    """Return the copy count for an entry's duplicate row at the given 0-based index."""
    return F.col("copies") + (duplicate_index < F.col("n_favoured")).cast("int")


def _assign_duplicate_copies(df: DataFrame) -> DataFrame:
    """Set ``copies`` individually for rows that share a key."""
    indexed = with_row_index(df, ["key", F.xxhash64(F.to_json("row"))], "place")
    key_offsets = LookupTable(
        indexed.groupBy("key").agg(F.min("place").alias("first")), "key"
    )
    copies = _count_copies(F.col("place") - F.col("first"))
    return key_offsets.attach(indexed).withColumn("copies", copies).select(*df.columns)


def _mix_key() -> Column:
    return document_key().withField("source", F.col("source").cast("string"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, allocating the budget by water-filling.

    ``level``, the words per unit of weight, increases until the uncapped sources use up the
    remaining budget.
    """
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = (budget - capped_words) / uncapped_weight


def _tree_reduce(candidates: DataFrame, n_nodes: int) -> DataFrame:
    """Run pivotal sampling as a tree reduction, leaving at most one undecided candidate per source.

    ``mass`` is the expected word count of a candidate's extra copy, and ``room`` is that copy's
    full word count. Each node decides all but one candidate and passes that one to its parent.
    """
    is_undecided = (F.col("mass") > 0) & (F.col("mass") < F.col("room"))
    decided = []
    while n_nodes:
        decided.append(candidates.filter(~is_undecided))
        node_candidates = F.sort_array(
            F.collect_list(F.struct("lot", "entry", "room", "mass"))
        )
        nodes = candidates.filter(is_undecided).groupBy("entry.key.source", "node")
        sampled = nodes.agg(node_candidates.alias("entrants")).select(
            F.floor(F.col("node") / _FAN_IN).alias("node"),
            once(_pivotal_sample(F.col("entrants"))).alias("played"),
        )
        candidates = materialize(sampled.select("node", F.inline("played")))
        n_nodes = math.ceil(n_nodes / _FAN_IN) if n_nodes > 1 else 0
    return reduce(DataFrame.unionByName, decided, candidates)


def _pivotal_sample(candidates: Column) -> Column:
    """Run sequential pivotal sampling over an array, keeping the undecided candidate at index 0."""

    def merge(acc: Column, candidate: Column) -> Column:
        return F.concat(_pivotal_step(acc[0], candidate), F.slice(acc, 2, F.size(acc)))

    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), F.slice(candidates, 1, 1), merge
    )


def _pivotal_step(left: Column, right: Column) -> Column:
    """Randomly pick one of two candidates and transfer mass to it, up to its capacity (``room``).

    Returns both candidates, with the undecided one first.
    """
    total = left["mass"] + right["mass"]
    left_max = F.least(total, left["room"])
    left_min = F.greatest(total - right["room"], F.lit(0.0))
    uniform = F.shiftrightunsigned(F.xxhash64(left["lot"], right["lot"]), 11) / 2.0**53
    # This selection probability preserves each candidate's expected mass.
    pick_left = uniform * (left_max - left_min) < left["mass"] - left_min

    def transfer(pair: Column) -> Column:
        mass = F.least(total, pair[0]["room"])
        recipient = pair[0].withField("mass", mass)
        donor = pair[1].withField("mass", total - mass)
        at_capacity = mass == pair[0]["room"]
        return F.when(at_capacity, F.array(donor, recipient)).otherwise(
            F.array(recipient, donor)
        )

    return let(
        F.when(pick_left, F.array(left, right)).otherwise(F.array(right, left)),
        transfer,
    )
