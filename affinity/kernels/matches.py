"""Top-k match search over one candidate shard for a task's subjects."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from affinity.functions.scoring import ScoringConfig
from affinity.kernels.arrays import iter_chunks
from affinity.kernels.forest import SUBJECT_BATCH_SIZE, Forest
from affinity.kernels.keywords import Keywords, Postings
from affinity.kernels.leaders import TopKCandidates
from affinity.kernels.scores import Candidates, Scorer

# Floating-point error can push a cosine similarity this far above 1.
ROUNDING_MARGIN = 1e-14

# Id of the list of all candidates, indexed alongside the posting lists per keyword and sign.
_ALL_CANDIDATES = -1


class ProfileIndex:
    """A shard's ``candidates`` sorted by id, with a ``forest`` over their posting lists."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        """Load the batches, releasing them before building the forest to limit peak memory."""
        self.candidates = Candidates(pa.Table.from_batches(batches).sort_by("id"))
        pa.default_memory_pool().release_unused()
        all_rows = np.arange(len(self.candidates.ids))
        posting_pairs = _build_posting_pairs(self.candidates.keywords, all_rows)
        self.forest = Forest(self.candidates.facts, *posting_pairs)


def best_matches(
    subjects: pa.Table,
    shard: pa.Table | ProfileIndex,
    scoring: ScoringConfig,
    k: int,
    slack: int = 0,
) -> pa.Table:
    """Return each subject's top ``k`` candidates at or above its ``floor`` grade.

    Keywords increase a score only if some keyword has same-sign weights on both sides. A subject's
    best matches are therefore either in its own keywords' posting lists, where similarity is at
    most 1, or in the list of all candidates, where it can be treated as 0.
    """
    index = ProfileIndex(shard.to_batches()) if isinstance(shard, pa.Table) else shard
    scorer = Scorer(subjects, index.candidates, scoring)
    forest = index.forest
    top_k = TopKCandidates(np.asarray(subjects["floor"]), k, scoring.decimals, slack)
    max_keyword_term = scoring.keywords * (1 + ROUNDING_MARGIN)

    def compute_upper_bound(subject: np.ndarray, node: np.ndarray) -> np.ndarray:
        return scorer.best_fit(subject, *forest.box(node)) + max_keyword_term * (
            forest.list[node] != _ALL_CANDIDATES
        )

    def score_pairs(subject: np.ndarray, candidate: np.ndarray) -> None:
        fit = scorer.fit(subject, candidate)
        eligible = top_k.admits(subject, candidate, top_k.grade(fit + max_keyword_term))
        subject = subject[eligible]
        candidate = candidate[eligible]
        top_k.offer(
            subject, candidate, fit[eligible] + scorer.keyword_term(subject, candidate)
        )

    for batch in iter_chunks(np.arange(len(subjects)), SUBJECT_BATCH_SIZE):
        forest.search(
            *_build_posting_pairs(scorer.mine, batch),
            top_k,
            compute_upper_bound,
            score_pairs
        )
    return top_k.table(subjects, index.candidates.ids)


def _build_posting_pairs(
    keywords: Keywords, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, list id) pairs for the all-candidates list and each non-zero-weight keyword."""
    entry = keywords.entries_of(rows)[1]
    entry = entry[keywords.sign[entry] != 0]
    list_ids = Postings.list_number(keywords.term[entry], keywords.sign[entry])
    return np.append(rows, keywords.owner[entry]), np.append(
        np.full(len(rows), _ALL_CANDIDATES), list_ids
    )
