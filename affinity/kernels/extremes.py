"""Find the lowest positive scores in one candidate shard and count all positive scores."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from affinity.functions.scoring import ScoringConfig
from affinity.kernels.arrays import iter_chunks
from affinity.kernels.forest import SUBJECT_BATCH_SIZE, Forest
from affinity.kernels.keywords import Postings, cosine_similarities
from affinity.kernels.leaders import TopKCandidates
from affinity.kernels.scores import Candidates, Scorer

# For coordinates up to this magnitude, proximity alone keeps a score from rounding to 0.
MAX_COORDINATE = 5_000


def find_worst_matches(subjects: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each subject's ``k`` lowest positive scores, with ``n_positive`` set on the lowest.

    The search runs in ascending order of time and location fit. It also counts every zero-fit
    candidate, mostly a whole node at a time. Keywords change whether a score is positive only for
    pairs with no proximity or with opposite-sign weights, so those are scored individually.
    """
    candidates = candidates.sort_by([("id", "descending")])
    scorer = Scorer(subjects, Candidates(candidates), ScoringConfig())
    subject_in_range, candidate_in_range = (
        (np.abs(features[2:]) <= MAX_COORDINATE).all(axis=0)
        for features in (scorer.subjects, scorer.candidates)
    )
    forest = Forest(
        scorer.candidates,
        np.arange(len(candidates)),
        lists=candidate_in_range.astype(np.int64),
    )
    bottom_k = TopKCandidates(
        np.full(len(subjects), np.finfo(float).min), k, scorer.scoring.decimals
    )
    n_positive = np.full(len(subjects), len(candidates))

    def offer_positive(
        subject: np.ndarray, candidate: np.ndarray, score: np.ndarray
    ) -> np.ndarray:
        is_positive = bottom_k.grade(score) > 0
        bottom_k.offer(
            subject[is_positive], candidate[is_positive], -score[is_positive]
        )
        return is_positive

    def evaluate_nodes(subject: np.ndarray, node: np.ndarray) -> np.ndarray:
        box = forest.box(node)
        is_zero_fit = bottom_k.grade(scorer.best_fit(subject, *box)) == 0
        np.subtract.at(n_positive, subject[is_zero_fit], forest.size[node[is_zero_fit]])
        return np.where(is_zero_fit, -np.inf, -scorer.least_fit(subject, *box))

    def score_pairs(subject: np.ndarray, candidate: np.ndarray) -> None:
        fit = scorer.fit(subject, candidate)
        is_zero_fit = bottom_k.grade(fit) == 0
        np.subtract.at(n_positive, subject[is_zero_fit], 1)
        eligible = ~is_zero_fit & bottom_k.admits(
            subject, candidate, bottom_k.grade(-fit)
        )
        subject = subject[eligible]
        candidate = candidate[eligible]
        offer_positive(
            subject, candidate, fit[eligible] + scorer.keyword_term(subject, candidate)
        )

    for batch in iter_chunks(np.arange(len(subjects)), SUBJECT_BATCH_SIZE):
        forest.search(
            np.repeat(batch, 2),
            np.tile([0, 1], len(batch)),
            bottom_k,
            evaluate_nodes,
            score_pairs,
        )
    for subject, candidate, keyword_term in chain(
        _iter_shared_keyword_pairs(
            scorer, subject_in_range, candidate_in_range, opposed_only=True
        ),
        _iter_shared_keyword_pairs(scorer, subject_in_range, ~candidate_in_range),
        _iter_shared_keyword_pairs(
            scorer, ~subject_in_range, np.ones_like(candidate_in_range)
        ),
    ):
        fit = scorer.fit(subject, candidate)
        is_positive = offer_positive(subject, candidate, fit + keyword_term)
        np.add.at(
            n_positive,
            subject,
            is_positive.astype(np.int64) - (bottom_k.grade(fit) > 0),
        )

    subject, _, score, rank = bottom_k.pairs()
    matches = bottom_k.table(subjects, candidates).drop_columns(["score", "rank"])
    counts = np.where(rank == 1, n_positive[subject], 0)
    return matches.append_column("score", [-score]).append_column(
        "n_positive", [counts]
    )


def _iter_shared_keyword_pairs(
    scorer: Scorer,
    subject_mask: np.ndarray,
    candidate_mask: np.ndarray,
    opposed_only: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (subject, candidate, keyword term) batches for selected rows that share a keyword."""
    subject_keywords = scorer.mine
    postings = Postings(scorer.theirs, candidate_mask[scorer.theirs.owner])
    spans = postings.span(
        subject_keywords.term, -subject_keywords.sign if opposed_only else None
    )
    for rows, row, candidate, sums in postings.walk(
        subject_keywords, np.flatnonzero(subject_mask), *spans
    ):
        if opposed_only:
            sums = subject_keywords.shared_sums(rows[row], scorer.theirs, candidate)
        yield rows[row], candidate, scorer.scoring.keywords * cosine_similarities(sums)
