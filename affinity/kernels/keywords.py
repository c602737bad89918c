"""Keyword profiles stored as flat arrays."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from affinity.kernels.arrays import (
    chunk_by_cost,
    expand_ranges,
    list_parent_indices,
    search_sorted,
)

_ENTRY_BATCH_SIZE = 1 << 16


class Keywords:
    """A table's keyword entries, each with an ``owner`` row, a ``term`` index and a ``weight``."""

    def __init__(self, profiles: pa.ChunkedArray, vocabulary: pa.Array):
        keyword, weight = pc.list_flatten(profiles).flatten()
        term = np.asarray(pc.fill_null(pc.index_in(keyword, vocabulary), -1), np.int64)
        in_vocabulary = term >= 0
        self.n_rows = len(profiles)
        self.n_terms = len(vocabulary)
        self.owner = list_parent_indices(profiles)[in_vocabulary]
        self.term = term[in_vocabulary]
        self.weight = np.asarray(weight)[in_vocabulary]
        self.sign = np.sign(self.weight).astype(np.int64)
        self._counts = np.bincount(self.owner, minlength=self.n_rows)
        self._first = np.cumsum(self._counts) - self._counts

    def entries_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all entries of the given rows as (position in ``rows``, entry index)."""
        return expand_ranges(self._first[rows], self._counts[rows])

    def find(self, rows: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up (row, term) pairs and return the indices and weights of those found."""
        signatures, keys, weights = self._index
        signature_hits = np.flatnonzero(signatures[rows] & _signature_bit(term))
        found, entry = search_sorted(
            keys, rows[signature_hits] * self.n_terms + term[signature_hits]
        )
        return signature_hits[found], weights[entry]

    def shared_sums(
        self, rows: np.ndarray, other: "Keywords", other_rows: np.ndarray
    ) -> np.ndarray:
        """Apply ``compute_weight_sums`` to the keywords shared by each pair of rows."""
        sums = np.zeros((4, len(rows)))
        for batch in chunk_by_cost(self._counts[rows], _ENTRY_BATCH_SIZE):
            pair, entry = self.entries_of(rows[batch])
            found, other_weights = other.find(other_rows[batch][pair], self.term[entry])
            sums[:, batch] = compute_weight_sums(
                pair[found], self.weight[entry[found]], other_weights, len(batch)
            )
        return sums

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per-row 64-bit signatures for prefiltering terms, plus sorted entry keys and weights."""
        signatures = np.zeros(self.n_rows, np.int64)
        np.bitwise_or.at(signatures, self.owner, _signature_bit(self.term))
        keys = self.owner * self.n_terms + self.term
        order = np.argsort(keys)
        return signatures, keys[order], self.weight[order]


class Postings:
    """Posting lists of selected candidate entries, one per term and sign, sorted by ``owner``."""

    def __init__(self, keywords: Keywords, selection: np.ndarray | slice = slice(None)):
        list_ids = self.list_number(keywords.term[selection], keywords.sign[selection])
        order = np.argsort(list_ids, kind="stable")
        self.owner = keywords.owner[selection][order]
        self.weight = keywords.weight[selection][order]
        self._first = np.searchsorted(
            list_ids[order], np.arange(3 * keywords.n_terms + 1)
        )
        self._n_rows = keywords.n_rows

    @staticmethod
    def list_number(term: np.ndarray, sign: np.ndarray | int) -> np.ndarray:
        return 3 * term + sign + 1

    def span(
        self, term: np.ndarray, sign: np.ndarray | int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each term's postings for ``sign`` (all signs if None)."""
        start = self._first[self.list_number(term, -1 if sign is None else sign)]
        return (
            start,
            self._first[self.list_number(term, 1 if sign is None else sign) + 1]
            - start,
        )

    def walk(
        self,
        subject_keywords: Keywords,
        subjects: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Scan the posting range given for each subject entry, in batches of subjects.

        Yields the batch's subjects and, for each matched pair in ascending order, the subject's
        position in the batch, the candidate, and ``compute_weight_sums`` over the matched entries.
        """
        costs = np.bincount(
            subject_keywords.owner, length, subject_keywords.n_rows
        ).astype(np.int64)
        for batch in chunk_by_cost(costs[subjects] + 1, _ENTRY_BATCH_SIZE):
            row, entry = subject_keywords.entries_of(subjects[batch])
            hit, posting = expand_ranges(start[entry], length[entry])
            pair_keys = row[hit] * self._n_rows + self.owner[posting]
            pairs, pair_idx = np.unique(pair_keys, return_inverse=True)
            sums = compute_weight_sums(
                pair_idx,
                subject_keywords.weight[entry][hit],
                self.weight[posting],
                len(pairs),
            )
            yield subjects[batch], *np.divmod(pairs, self._n_rows), sums


def build_vocabulary(profiles: pa.ChunkedArray) -> pa.Array:
    """Return the distinct keywords in a column of profiles."""
    return pc.unique(pc.list_flatten(profiles).flatten()[0])


def compute_weight_sums(
    pair_idx: np.ndarray, left: np.ndarray, right: np.ndarray, n_pairs: int
) -> np.ndarray:
    """Return a (4, n_pairs) array of dot products, both squared norms, and keyword counts."""
    terms = (left * right, left * left, right * right, None)
    return np.array([np.bincount(pair_idx, term, n_pairs) for term in terms], float)


def cosine_similarities(sums: np.ndarray) -> np.ndarray:
    """Return the cosine similarity per column of ``compute_weight_sums``, or 0 if undefined."""
    denominator = np.sqrt(sums[1]) * np.sqrt(sums[2])
    is_defined = (denominator > 0) & (denominator < np.inf)
    return np.divide(
        sums[0], denominator, out=np.zeros(len(denominator)), where=is_defined
    )


def _signature_bit(term: np.ndarray) -> np.ndarray:
    return 1 << (term & 63)
