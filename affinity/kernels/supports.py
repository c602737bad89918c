"""Per-partition support counting for candidate itemsets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from affinity.kernels.arrays import iter_chunks, list_parent_indices

_CANDIDATE_BATCH_SIZE = 512


def count_supports(
    batches: Iterator[pa.RecordBatch], items: Sequence, candidates: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the index and partial ``freq`` of each candidate itemset found in the baskets.

    ``candidates`` contains one matrix per itemset size, whose rows are indices into ``items``.
    Candidates are numbered consecutively across the matrices. Each item has a bitmap with one bit
    per basket, so a candidate is tested against 64 baskets at a time.
    """
    support_counts = np.zeros(sum(len(level) for level in candidates), np.int64)
    for batch in batches:
        bitmaps = _build_item_bitmaps(batch["items"], items)
        support_counts += np.concatenate(
            [
                np.bitwise_count(np.bitwise_and.reduce(bitmaps[chunk.T])).sum(
                    axis=1, dtype=np.int64
                )
                for level in candidates
                for chunk in iter_chunks(level, _CANDIDATE_BATCH_SIZE)
            ]
        )
    matched_idx = np.flatnonzero(support_counts)
    yield pa.record_batch(
        {"candidate": matched_idx, "freq": support_counts[matched_idx]}
    )


def _build_item_bitmaps(baskets: pa.ListArray, items: Sequence) -> np.ndarray:
    """Build one row of 64-bit words per item, with a bit set for each basket that contains it."""
    flat_items = pc.list_flatten(baskets)
    item_idx = np.asarray(
        pc.fill_null(pc.index_in(flat_items, pa.array(items, flat_items.type)), -1)
    )
    basket_idx = list_parent_indices(baskets)[item_idx >= 0]
    n_words = len(baskets) // 64 + 1
    word_idx = item_idx[item_idx >= 0].astype(np.int64) * n_words + basket_idx // 64
    bitmaps = np.zeros(len(items) * n_words, np.uint64)
    np.bitwise_or.at(
        bitmaps, word_idx, np.uint64(1) << (basket_idx % 64).astype(np.uint64)
    )
    return bitmaps.reshape(len(items), n_words)
