"""Running top-k candidates for each subject in a task."""

import numpy as np
import pyarrow as pa

from affinity.kernels.arrays import distinct, find_run_starts

_EMPTY_SLOT = 1 << 62


class TopKCandidates:
    """Tracks the top ``k`` candidates per subject, both identified by row index.

    Candidates are ranked by *grade* (the score rounded to ``decimals`` and scaled to an integer),
    with ties going to the lower row index. Those below the subject's ``floor`` grade are dropped.
    The last ``slack`` slots must be filled, but the search does not try to improve them.
    """

    def __init__(self, floor: np.ndarray, k: int, decimals: int, slack: int = 0):
        self._scale, self._slack = 10.0**decimals, slack
        self._grade = np.repeat(floor[:, None], k, axis=1)
        self._candidate = np.tile(_EMPTY_SLOT + np.arange(k), (len(floor), 1))
        self._score = np.zeros((len(floor), k))

    def grade(self, score: np.ndarray) -> np.ndarray:
        return np.floor(score * self._scale + 0.5)

    def bar(self, subject: np.ndarray) -> np.ndarray:
        """Return a score threshold below which no candidate can enter the subject's top k."""
        return (self._grade[subject, -1] - 1) / self._scale

    def admits(
        self, subject: np.ndarray, candidate: np.ndarray, grade: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate would outrank the subject's k-th entry."""
        return self._beats(subject, candidate, grade, -1)

    def is_worth_a_search(
        self, subject: np.ndarray, candidate: np.ndarray, grade: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate would fill an empty slot or outrank a non-slack entry."""
        is_full = self._candidate[subject, -1] < _EMPTY_SLOT
        return self._beats(subject, candidate, grade, -1 - self._slack * is_full)

    def offer(
        self, subject: np.ndarray, candidate: np.ndarray, score: np.ndarray
    ) -> None:
        """Merge scored pairs into the top k, deduplicating repeated pairs."""
        grade = self.grade(score)
        accepted = self.admits(subject, candidate, grade)
        affected_subjects = distinct(subject[accepted])
        if not len(affected_subjects):
            return
        k = self._grade.shape[1]
        subject = np.concatenate([subject[accepted], np.repeat(affected_subjects, k)])
        candidate = np.concatenate(
            [candidate[accepted], self._candidate[affected_subjects].ravel()]
        )
        grade = np.concatenate(
            [grade[accepted], self._grade[affected_subjects].ravel()]
        )
        score = np.concatenate(
            [score[accepted], self._score[affected_subjects].ravel()]
        )

        order = np.lexsort((candidate, -grade, subject))
        is_first = np.ones(len(order), bool)
        is_first[1:] = (np.diff(subject[order]) != 0) | (np.diff(candidate[order]) != 0)
        order = order[is_first]
        top_idx = order[find_run_starts(subject[order])[:, None] + np.arange(k)]
        self._candidate[affected_subjects] = candidate[top_idx]
        self._grade[affected_subjects] = grade[top_idx]
        self._score[affected_subjects] = score[top_idx]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the subject, candidate, score and one-based rank of every filled slot."""
        subject, slot = np.nonzero(self._candidate < _EMPTY_SLOT)
        rank = (slot + 1).astype(np.int32)
        return subject, self._candidate[subject, slot], self._score[subject, slot], rank

    def table(self, subjects: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return ``pairs`` as an Arrow table, mapping row indices to the given tables' ids."""
        subject, candidate, score, rank = self.pairs()
        ids = subjects["id"].take(subject), candidates["id"].take(candidate)
        return pa.table(
            [*ids, score, rank], ["subject_id", "candidate_id", "score", "rank"]
        )

    def _beats(
        self,
        subject: np.ndarray,
        candidate: np.ndarray,
        grade: np.ndarray,
        slot: np.ndarray | int,
    ) -> np.ndarray:
        current = self._grade[subject, slot]
        return (grade > current) | (
            (grade == current) & (candidate < self._candidate[subject, slot])
        )
