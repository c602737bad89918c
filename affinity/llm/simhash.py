"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most ``d`` bits and are split into ``d + r`` blocks, they match on
at least ``r`` blocks (Manku, Jain and Das Sarma, 2007). Distinct fingerprints are bucketed by every
combination of ``r`` blocks and compared only within a bucket, with no false negatives.
"""

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from affinity.functions.numbers import integer_array
from affinity.kernels.arrays import iter_chunks
from affinity.llm.components import (
    MEMBERS_SCHEMA,
    to_members_table,
    find_local_components,
    merge_components,
)
from affinity.llm.rows import document_key, keyed, map_texts, text_or_empty
from affinity.operators.joins import LookupTable
from affinity.operators.ranking import top_k_per_group
from affinity.runtime import (
    Limit,
    materialize,
    materialize_counting,
    materialize_with_metrics,
    parallelism,
)

ROWS_PER_SLICE = Limit("simhash.rowsPerSlice", 1024)
ROWS_PER_TASK = Limit("simhash.rowsPerTask", 1_000_000)

_FINGERPRINT_BITS = 64
_SHINGLE_SEED = 42
# Above this expected bucket size, adding buckets is cheaper than comparing random collisions.
_MAX_EXPECTED_BUCKET_SIZE = 256
_LINK_CONTRACTION_THRESHOLD = 1 << 20


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash from the XXH64 hashes of all word shingles, including repeats.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        lambda texts: [_compute_simhash(t, shingle_words) for t in texts], text, "long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts share fingerprint 0 and are linked
    normally, as are rows with a null id; a group with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = LookupTable(
        _find_duplicate_groups(fingerprints, max_distance), "fingerprint"
    )
    component_id = F.coalesce("keeper.doc_id", "key.doc_id").alias("component_id")
    return groups.attach(fingerprints, "left").select(
        "key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept (nulls last), with ties broken by a row hash. Null and
    empty texts form a single group, so one of them is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = LookupTable(
        _find_duplicate_groups(fingerprints, max_distance), "fingerprint"
    ).attach(fingerprints)
    is_canonical = (F.col("key") == F.col("keeper")).alias("stays")
    duplicate_keys, (n_repeated,) = materialize_with_metrics(
        grouped.groupBy("key", is_canonical)
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count"),
        n_repeated=F.count_if("stays"),
    )
    keyed_docs = keyed(docs, document_key())
    deduplicated = LookupTable(duplicate_keys.select("key"), "key").attach(
        keyed_docs, "left_anti"
    )
    if n_repeated:
        tied_rows = LookupTable(duplicate_keys.filter("stays"), "key").attach(
            keyed_docs, "left_semi"
        )
        first_per_key = top_k_per_group(
            tied_rows, ["key"], [F.xxhash64(F.to_json("row"))], 1, "place"
        )
        deduplicated = deduplicated.unionByName(first_per_key.drop("place"))
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, n_rows: int, max_distance: int
) -> DataFrame:
    """Return ``fingerprint`` and ``component`` for each fingerprint that has a near duplicate.

    The input has ``n_rows`` distinct fingerprints. Oversized buckets are re-blocked on their unused
    bits while that reduces work. Any that remain oversized are sliced, and each pair of slices is
    compared in its own cell to bound task size. Tasks emit a row per linked fingerprint, not pairs.
    """
    spark = fingerprints.sparkSession
    masks = build_block_masks(n_rows, max_distance)
    bucketed = _assign_buckets(fingerprints.select("fingerprint"), integer_array(masks))
    cell_dfs, n_cell_rows = [], n_rows * len(masks)
    while True:
        oversized, n_oversized = materialize_counting(
            _count_bucket_sizes(bucketed, "mask").filter("slices > 1")
        )
        if not n_oversized:
            cell_dfs.append(
                bucketed.select("fingerprint", F.col("bucket").alias("cell"))
            )
            break
        split_plans, (n_divisible, n_copies) = materialize_with_metrics(
            _with_finer_masks(oversized, bucketed, max_distance),
            n_divisible=F.count("finer"),
            n_copies=F.sum(
                F.col("count") * F.coalesce(F.array_size("finer"), "slices")
            ),
        )
        with_plans = LookupTable(split_plans.drop("count"), "bucket").attach(
            bucketed, "left"
        )
        cell_dfs.append(_in_cells(with_plans.filter("finer IS NULL")))
        n_cell_rows += n_copies
        if not n_divisible:
            break
        bucketed = materialize(
            _assign_buckets(with_plans, F.col("finer")).select(*bucketed.columns)
        )

    n_tasks = max(math.ceil(n_cell_rows / ROWS_PER_TASK.of(spark)), parallelism(spark))
    cells = reduce(DataFrame.union, cell_dfs).withColumn(
        "task", F.pmod("cell", F.lit(n_tasks))
    )
    members = cells.groupBy("task").applyInArrow(
        lambda rows: _verify_candidate_pairs(rows, max_distance), MEMBERS_SCHEMA
    )
    return merge_components(members).withColumnRenamed("node", "fingerprint")


def build_block_masks(n_rows: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match on at least one.

    Larger inputs get more and wider masks, which keeps random collisions low at any scale.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {_FINGERPRINT_BITS - 1} bits")
    for n_blocks in range(max_distance + 1, _FINGERPRINT_BITS + 1):
        n_matching = n_blocks - max_distance
        if n_rows <= _MAX_EXPECTED_BUCKET_SIZE * 2 ** (
            _FINGERPRINT_BITS * n_matching / n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    return (
        np.array(list(map(sum, combinations(blocks, n_matching))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_buckets(rows: DataFrame, masks: Column) -> DataFrame:
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return rows.withColumn("mask", F.explode(masks)).withColumn("bucket", bucket)


def _count_bucket_sizes(bucketed: DataFrame, *extra_cols: str) -> DataFrame:
    n_slices = F.ceil(F.col("count") / ROWS_PER_SLICE.of(bucketed.sparkSession))
    return (
        bucketed.groupBy("bucket", *extra_cols).count().withColumn("slices", n_slices)
    )


def _with_finer_masks(
    oversized: DataFrame, bucketed: DataFrame, max_distance: int
) -> DataFrame:
    """Replace ``mask`` with ``finer`` masks, each extending it by one block of its unused bits.

    ``finer`` is null unless re-blocking produces fewer cell rows than slicing the bucket.
    """
    bits = integer_array(
        [1 << bit for bit in range(_FINGERPRINT_BITS - 1)]
        + [-(1 << _FINGERPRINT_BITS - 1)]
    )
    unused_bits = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    n_blocks = max_distance + 1

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(unused_bits, lambda _, index: index % n_blocks == block)
        return F.aggregate(
            block_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    finer_masks = F.transform(F.lit(list(range(n_blocks))), extend_mask)
    candidates = LookupTable(
        oversized.withColumn("finer", finer_masks).drop("mask"), "bucket"
    )
    members = candidates.attach(bucketed).withColumnRenamed("bucket", "parent")
    child_sizes = _count_bucket_sizes(
        _assign_buckets(members, F.col("finer")), "parent"
    )
    cost = F.col("count") * F.col("slices")
    split_costs = child_sizes.groupBy(F.col("parent").alias("bucket")).agg(
        F.sum(cost).alias("after")
    )
    with_costs = candidates.table.join(split_costs, "bucket")
    return with_costs.withColumn(
        "finer", F.when(F.col("after") < cost, F.col("finer"))
    ).drop("after")


def _in_cells(rows: DataFrame) -> DataFrame:
    """Replicate each fingerprint into one comparison ``cell`` per slice of its bucket."""
    n_slices = F.coalesce("slices", F.lit(1))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), n_slices))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    cell = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return rows.select("fingerprint", cell.alias("cell"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint(text_or_empty(), shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )


def _find_duplicate_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row group to ``keeper``, the key of its canonical row."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("is_last"), "key")
    distinct, n_distinct = materialize_counting(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components = LookupTable(
        link_fingerprints(distinct, n_distinct, max_distance), "fingerprint"
    )
    duplicates = components.attach(distinct, "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    duplicates = duplicates.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    canonical_keys = duplicates.groupBy("component").agg(
        F.min("first")["key"].alias("keeper")
    )
    return (
        LookupTable(canonical_keys, "component")
        .attach(duplicates)
        .select("fingerprint", "keeper")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for chunk in iter_chunks(hashes, np.iinfo(np.uint16).max):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _verify_candidate_pairs(rows: pa.Table, max_distance: int) -> pa.Table:
    """Check the Hamming distance of all pairs in each cell and return component memberships."""
    rows = rows.sort_by("cell")
    cells = np.asarray(rows["cell"])
    fingerprints = np.asarray(rows["fingerprint"])
    remaining_in_cell = (
        np.searchsorted(cells, cells, "right") - np.arange(len(cells)) - 1
    )
    edges = [np.empty((2, 0), np.int64)]
    n_new_edges = 0
    active = np.arange(len(cells))
    for offset in range(1, remaining_in_cell.max() + 1):
        active = active[remaining_in_cell[active] >= offset]
        left = fingerprints[active]
        right = fingerprints[active + offset]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        edges.append(np.array([left[is_match], right[is_match]]))
        n_new_edges += edges[-1].shape[1]
        if n_new_edges > _LINK_CONTRACTION_THRESHOLD:
            edges = [find_local_components(np.hstack(edges))]
            n_new_edges = 0
    return to_members_table(np.hstack(edges))
