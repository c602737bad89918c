"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words."""

from collections.abc import Iterator, Sequence

import numpy as np

from affinity.kernels.arrays import find_run_starts

# A subsequence's three UTF-16 code units, word index and gap count pack into one sortable integer.
_WORD_BITS, _GAP_BITS = 9, 3


class SubsequenceKernel:
    """Word similarity based on shared three-character subsequences, including word boundaries.

    An occurrence may skip up to ``max_gaps`` characters, each penalized by a factor of ``decay``,
    so the kernel tolerates insertions. Its value is the cosine similarity of the weighted counts,
    raised to ``degree`` to suppress spurious matches. Words must not contain spaces.
    """

    def __init__(
        self,
        landmarks: Sequence[str],
        decay: float = 0.8,
        max_gaps: int = 2,
        degree: int = 2,
    ):
        if not 0 <= max_gaps < 1 << _GAP_BITS:
            raise ValueError(
                f"a subsequence may skip at most {(1 << _GAP_BITS) - 1} characters"
            )
        self.landmarks = list(landmarks)
        self.decay = decay
        self.max_gaps = max_gaps
        self.degree = degree
        batches = self._features(self.landmarks)
        parts = [
            (keys, offset + word_ids, weights)
            for offset, keys, word_ids, weights in batches
        ]
        keys, word_ids, weights = map(np.concatenate, zip(*parts))
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._owners = word_ids[order]
        self._weights = weights[order]

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of a few hundred words."""
        n_landmarks = len(self.landmarks)
        for offset, keys, word_ids, weights in self._features(words):
            n_words = min(len(words) - offset, 1 << _WORD_BITS)
            starts = find_run_starts(keys)
            begin, end = (
                np.searchsorted(self._keys, keys[starts], side)
                for side in ("left", "right")
            )
            begin, n_matches = np.repeat(
                [begin, end - begin], np.diff(starts, append=len(keys)), 1
            )
            match_indices = np.repeat(
                begin - (np.cumsum(n_matches) - n_matches), n_matches
            )
            match_indices += np.arange(len(match_indices))
            flat_indices = np.repeat(word_ids * n_landmarks, n_matches)
            flat_indices += self._owners[match_indices]
            cosines = np.zeros(n_words * n_landmarks, np.float32)
            np.add.at(
                cosines,
                flat_indices,
                np.repeat(weights, n_matches) * self._weights[match_indices],
            )
            cosines **= self.degree
            yield cosines.reshape(n_words, n_landmarks)

    def nystroem_map(self) -> np.ndarray:
        """Return the matrix that projects ``similarities`` to Nystroem kernel features."""
        gram = np.vstack(list(self.similarities(self.landmarks))).astype(np.float64)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_significant = eigenvalues > 1e-5
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])

    def _features(self, words: Sequence[str]) -> Iterator[tuple]:
        """Yield (offset, subsequence keys, word ids, L2-normalized weights) per batch of words."""
        for offset in range(0, len(words), 1 << _WORD_BITS):
            joined = "  ".join(words[offset : offset + (1 << _WORD_BITS)])
            code_units = np.frombuffer(f" {joined} ".encode("utf-16-le"), "<u2").astype(
                np.int64
            )
            unit_word_ids = (np.cumsum(code_units == ord(" ")) - 1) // 2
            entries = []
            for gaps in range(self.max_gaps + 1):
                positions = np.flatnonzero(
                    unit_word_ids[: -gaps - 2] == unit_word_ids[gaps + 2 :]
                )
                endpoints = (
                    code_units[positions] << 32 | code_units[positions + gaps + 2]
                )
                tag = unit_word_ids[positions] << _GAP_BITS | gaps
                for middle in range(1, gaps + 2):
                    key = endpoints | code_units[positions + middle] << 16
                    entries.append(key << (_WORD_BITS + _GAP_BITS) | tag)
            sorted_entries = np.sort(np.concatenate(entries))
            decays = self.decay ** np.arange(self.max_gaps + 1)
            starts = find_run_starts(sorted_entries >> _GAP_BITS)
            weights = np.add.reduceat(
                decays[sorted_entries & (1 << _GAP_BITS) - 1], starts
            )
            unique_entries = sorted_entries[starts] >> _GAP_BITS
            word_ids = unique_entries & (1 << _WORD_BITS) - 1
            norms = np.sqrt(np.bincount(word_ids, weights * weights))
            yield offset, unique_entries >> _WORD_BITS, word_ids, np.float32(
                weights / norms[word_ids]
            )
