"""Candidate generation, feature extraction and score upper bounds for PII detection.

A candidate that scores lower than labelling its tokens ``OUTSIDE`` cannot be in an optimal
segmentation. ``CandidatePrefilter`` uses the model's weights to prune most candidates in bulk on
that basis, so decoding the rest gives the same result as decoding them all. Its bounds must
account for every feature produced by ``features``.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd

from affinity.llm import pii_patterns as patterns
from affinity.llm.pii_surrogates import GIVEN_NAMES, KEY_PREFIXES, STREET_WORDS
from affinity.llm.semi_markov import OUTSIDE, SemiMarkovCRF

MAX_ENTITY_TOKENS, MAX_ENTITY_WORDS = 16, 7
CONTEXT_WIDTH = 20
TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")

_GIVEN_NAMES = frozenset(map(str.lower, GIVEN_NAMES))
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_REPEATED_CHAR_PATTERN = re.compile(r"(?<=(.))\1+")
_KEY_LENGTH = 20
_BLOCK = 1 << 16
_ROUNDING_MARGIN = 0.01
_HASH_BASE = 0x9E3779B97F4A7C15

Tokens = list[tuple[int, int]]


def candidates(
    text: str, tokens: Tokens
) -> Iterator[list[tuple[int, tuple[str, str, str]]]]:
    """For each token, yield the candidates ending at it as (first token index, context) pairs."""
    for last, (last_start, end) in enumerate(tokens):
        step, n_words = [], 1
        first_indices = range(last, max(last - MAX_ENTITY_TOKENS, -1), -1)
        for first in first_indices if text[last_start].isalnum() else ():
            start = tokens[first][0]
            n_words += first < last and tokens[first][1] < tokens[first + 1][0]
            if n_words > MAX_ENTITY_WORDS:
                break
            if text[start].isalnum() or text[start] in "+(":
                step.append((first, extract_context(text, start, end)))
        yield step


def extract_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    """Return a candidate's left context, text and right context."""
    return (
        text[max(start - CONTEXT_WIDTH, 0) : start],
        text[start:end],
        text[end : end + 2],
    )


def features(left_context: str, value: str, right_context: str) -> list[str]:
    """Extract the span-level features of a candidate."""
    class_table = _char_class_table()
    words = value.split()
    classes = value.translate(class_table)
    shape, n_digits = _REPEATED_CHAR_PATTERN.sub("", classes), classes.count("9")
    is_key = (
        value.startswith(KEY_PREFIXES) and len(words) == 1 and len(value) >= _KEY_LENGTH
    )
    is_title_case = (
        len(words) > 1 and classes[0] == "A" and shape.count(" A") == len(words) - 1
    )
    if is_key:
        shape = "key"
    elif value.isalnum() and 0 < n_digits < len(value):
        shape = f"code{min(len(value) // 6, 2)}"
    left = left_context[-2:].translate(class_table).rjust(2)
    right = right_context.translate(class_table).ljust(2)
    cue = _LETTERS_PATTERN.findall(_fold_case(left_context))[-2:]
    checks = {
        "email": "@" in value and patterns.is_email(value),
        "ip": shape == "9.9.9.9" and patterns.is_ip(value),
        "luhn": 13 <= n_digits <= 19
        and "A" not in shape.upper()
        and patterns.passes_luhn(value),
        "iban": classes.startswith("AA99") and patterns.is_iban(value),
        "key prefix": is_key,
        "hex groups": value.count(":") > 2 and len(words) == 1,
        "given name": is_title_case and _fold_case(words[0]) in _GIVEN_NAMES,
        "street": words[-1] in STREET_WORDS and shape.startswith("9 Aa"),
        "repeated word": not n_digits and len(set(words)) < len(words),
        "cut on the left": left[0].isalnum() and left[1] in ".-_@/+",
        "cut on the right": right[1].isalnum() and not right[0].isspace(),
    }
    passed_checks = [name for name, passed in checks.items() if passed]
    feature_names = [
        "span",
        f"shape {shape}",
        f"words {len(words)}",
        f"digits {min(n_digits, 20)}",
    ]
    feature_names += [
        *passed_checks,
        f"shape {shape} and {passed_checks}",
        f"first {words[0][:4]}",
    ]
    feature_names += [
        f"left {left}",
        f"right {right}",
        f"opens {shape[:2]}",
        f"closes {shape[-3:]}",
    ]
    feature_names += [
        f"after {cue[-1:]}",
        f"after {cue}",
        f"after {cue[-1:]} comes {shape}",
    ]
    feature_names += ["lower-case word"] * (" a" in shape)
    feature_names += [f"holds {symbol}" for symbol in shape if not symbol.isalnum()]
    if n_digits and len(value) < 30 and "a" not in shape:
        feature_names.append(f"layout {classes}")
    return list(dict.fromkeys(feature_names))


class CandidatePrefilter:
    """Prunes candidates by a score upper bound that assumes the best case for expensive features."""

    def __init__(self, model: SemiMarkovCRF):
        self._model = model
        transitions = model.transitions
        self._per_token = float(transitions[OUTSIDE, OUTSIDE])
        max_entry_gain = (transitions[:, 1:] - transitions[:, [OUTSIDE]]).max(axis=0)
        max_exit_gain = (transitions[1:] - transitions[OUTSIDE]).max(axis=1).clip(0)
        self._head_start = max_entry_gain + max_exit_gain + self._per_token

        # Features in a group are mutually exclusive, so each group adds at most its maximum weight.
        def zero_weights() -> np.ndarray:
            return np.zeros(model.weights.shape[1])

        weight_sums = defaultdict(lambda: defaultdict(zero_weights))
        groups = defaultdict(list)
        for name, row in model.features.items():
            family, _, key = name.partition(" ")
            if family == "shape" and " and [" in key:
                groups["shape", key.rpartition(" and [")[0], "checks"].append(row)
            elif family == "layout":
                groups["shape", _REPEATED_CHAR_PATTERN.sub("", key), "layout"].append(
                    row
                )
            elif family == "first":
                groups["first", _fold_case(key[0]), "letters"].append(row)
            elif family == "after" and "] comes " in key:
                groups["shape", key.partition("] comes ")[2], "cue"].append(row)
            elif family == "after" and ", " in key:
                groups["after", _LETTERS_PATTERN.findall(key)[-1], "pair"].append(row)
            elif family == "after":
                weight_sums["after"][
                    "".join(_LETTERS_PATTERN.findall(key))
                ] += model.weights[row]
            else:
                weight_sums[family][key] += model.weights[row]
        has_positive_weight = (model.weights > 0).any(axis=1).tolist()
        for (family, key, _), rows in groups.items():
            if any(has_positive_weight[row] for row in rows):
                weight_sums[family][key] += model.weights[rows].max(axis=0).clip(0)
        weight_sums["given"] = dict.fromkeys(_GIVEN_NAMES, self._at_most("given name"))
        weight_sums["holds"] = {
            symbol: weights.clip(0) for symbol, weights in weight_sums["holds"].items()
        }
        for shape, weights in weight_sums["shape"].items():
            weight_sums["best"][shape[:2]] = np.maximum(
                weight_sums["best"][shape[:2]], weights
            )
        families = "shape best first after given holds left right opens closes".split()
        self._tables = {
            family: _WeightTable(weight_sums[family], zero_weights())
            for family in families
        }
        count_grid = np.ndindex(MAX_ENTITY_WORDS + 1, 21, 2, 2)
        self._by_counts = np.array(
            [self._of_counts(*counts) for counts in count_grid], np.float32
        )
        # Maximum score given minimum word and lower-case word counts and a maximum digit count.
        max_scores = self._by_counts.reshape(MAX_ENTITY_WORDS + 1, 21, 2, 2, -1).max(
            axis=2
        )
        max_scores[:, :, 0] = max_scores.max(axis=2)
        self._best_counts = np.maximum.accumulate(
            np.maximum.accumulate(max_scores[::-1])[::-1], axis=1
        )

    def can_win(self, scores: np.ndarray, n_tokens: int) -> bool:
        """Return whether a candidate outscores ``OUTSIDE`` labels under best-case transitions."""
        return (
            scores + self._head_start
        ).max() + _ROUNDING_MARGIN >= n_tokens * self._per_token

    def hopeful(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and token count of each unpruned candidate, in text order."""
        for block_start in range(0, len(text), _BLOCK):
            block_end = block_start + _BLOCK
            offset = max(block_start - CONTEXT_WIDTH, 0)
            lookahead_tokens = islice(
                TOKEN_PATTERN.finditer(text, block_end), MAX_ENTITY_TOKENS
            )
            window_end = (
                max((token.end() for token in lookahead_tokens), default=block_end) + 2
            )
            for start, end, n_tokens in sorted(
                self._sift(f"  {text[offset:window_end]}  ")
            ):
                if block_start <= start + offset - 2 < block_end:
                    yield start + offset - 2, end + offset - 2, n_tokens

    def _at_most(self, *feature_names: str) -> np.ndarray:
        return sum(self._model.score([name]).clip(0) for name in feature_names)

    def _of_counts(
        self, n_words: int, n_digits: int, is_long: int, has_lower: int
    ) -> np.ndarray:
        known_features = [
            "span",
            f"words {n_words}",
            f"digits {n_digits}",
            *["holds  "] * (n_words > 1),
        ]
        known_features += ["lower-case word"] * has_lower
        possible_features = {
            "ip": n_words == 1 and n_digits >= 4,
            "luhn": 13 <= n_digits <= 19,
            "iban": n_digits >= 2 and is_long,
            "street": n_words > 1 and n_digits,
            "repeated word": n_words > 1 and not n_digits,
            "cut on the left": True,
            "cut on the right": True,
        }
        max_gain = self._at_most(
            *(name for name, is_possible in possible_features.items() if is_possible)
        )
        return (
            self._model.score(known_features)
            + max_gain
            + self._head_start
            + _ROUNDING_MARGIN
        )

    def _sift(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the unpruned candidates. ``text`` must be padded with two spaces at each end."""
        tables = self._tables
        codes = _to_code_points(text)
        classes = _char_class_codes()[codes]
        is_digit = classes == ord("9")
        is_non_space = classes != ord(" ")
        is_alnum = is_digit | (classes == ord("a")) | (classes == ord("A"))
        is_same_token = is_alnum[1:] & is_alnum[:-1]
        starts = np.flatnonzero(is_non_space[1:] & ~is_same_token) + 1
        ends = np.flatnonzero(is_non_space[:-1] & ~is_same_token) + 1
        word_starts, word_ends = _find_runs(is_non_space)
        word_idx = word_starts.searchsorted(starts, "right") - 1
        digit_cumsum = np.cumsum(is_digit)
        is_run_start = np.append(True, classes[1:] != classes[:-1])
        shape_idx = np.cumsum(is_run_start) - 1
        lower_cumsum = np.cumsum(
            (classes[starts] == ord("a")) & ~is_non_space[starts - 1]
        )
        folded_hash, layout_hash, shape_hash = map(
            _RollingHash,
            (_to_code_points(_fold_case(text)), classes, classes[is_run_start]),
        )

        is_letter = is_alnum & ~np.strings.isdecimal(codes.view("<U1"))
        cue_starts, cue_ends = (
            np.append(0, offsets) for offsets in _find_runs(is_letter)
        )
        cue_idx = cue_ends.searchsorted(starts, "right") - 1
        cue_start = (starts - CONTEXT_WIDTH).clip(
            cue_starts[cue_idx], cue_ends[cue_idx]
        )
        start_scores = tables["after"][folded_hash.of(cue_start, cue_ends[cue_idx])]
        start_scores += tables["left"][layout_hash.of(starts - 2, starts)]
        start_scores += tables["first"][folded_hash.of(starts, starts + 1)]
        start_scores += tables["given"][folded_hash.of(starts, word_ends[word_idx])]
        for symbol, check in (("@", "email"), (":", "hex groups")):
            start_scores[
                np.isin(word_idx, word_idx[codes[starts] == ord(symbol)])
            ] += self._at_most(check)
        end_scores = tables["right"][layout_hash.of(ends, ends + 2)]
        symbol_scores = tables["holds"][layout_hash.of(starts, starts + 1)]

        # Multi-token candidates starting at the same word share one upper bound, which prunes most.
        shape_start = shape_idx[starts]
        shape_end = shape_idx[ends - 1] + 1
        tail_scores = (
            end_scores
            + tables["closes"][shape_hash.of((shape_end - 3).clip(0), shape_end)]
        )
        tail_scores[~is_alnum[starts]] = -np.inf
        next_idx, farthest_idx = (
            np.arange(len(starts)) + n for n in (1, MAX_ENTITY_TOKENS - 1)
        )
        min_words = word_idx.take(next_idx, mode="clip") - word_idx + 1
        min_lower_words = lower_cumsum.take(next_idx, mode="clip") - lower_cumsum
        max_digits = (
            digit_cumsum[ends.take(farthest_idx, mode="clip") - 1]
            - digit_cumsum[starts - 1]
        )
        multi_token_bound = start_scores + _max_lookahead_scores(
            symbol_scores - self._per_token, tail_scores
        )
        multi_token_bound += self._best_counts[
            min_words, max_digits.clip(max=20), min_lower_words
        ]
        prefix_hashes = shape_hash.of(shape_start, shape_start + 2)
        multi_token_bound += (
            tables["opens"][prefix_hashes] + tables["best"][prefix_hashes]
        )
        key_initials = _to_code_points("".join(prefix[0] for prefix in KEY_PREFIXES))
        may_be_key = np.isin(codes[starts], key_initials) & (
            word_ends[word_idx] - starts >= _KEY_LENGTH
        )
        can_extend = (
            _meets_threshold(multi_token_bound, 0) | may_be_key | ~is_alnum[starts]
        )

        first = np.flatnonzero(
            is_alnum[starts] | np.isin(codes[starts], _to_code_points("+("))
        )
        partial_scores = start_scores[first]
        for n_tokens in range(1, MAX_ENTITY_TOKENS + 1):
            first = first[first + n_tokens <= len(starts)]
            valid_idx = np.flatnonzero(
                word_idx[first + n_tokens - 1] - word_idx[first] < MAX_ENTITY_WORDS
            )
            first = first[valid_idx]
            last = first + n_tokens - 1
            partial_scores = partial_scores.take(
                valid_idx, axis=0
            ) + symbol_scores.take(last, axis=0)
            start, end = starts[first], ends[last]
            shape_start = shape_idx[start]
            shape_end = shape_idx[end - 1] + 1
            n_words = word_idx[last] - word_idx[first] + 1
            n_digits = digit_cumsum[end - 1] - digit_cumsum[start - 1]
            counts_idx = (n_words * 21 + n_digits.clip(max=20)) * 2 + (
                end - start >= 15
            )
            upper_bound = partial_scores + end_scores.take(last, axis=0)
            upper_bound += self._by_counts.take(
                counts_idx * 2 + (lower_cumsum[last] > lower_cumsum[first]), axis=0
            )
            upper_bound += tables["shape"][shape_hash.of(shape_start, shape_end)]
            upper_bound += tables["opens"][
                shape_hash.of(shape_start, np.minimum(shape_start + 2, shape_end))
            ]
            upper_bound += tables["closes"][
                shape_hash.of(np.maximum(shape_end - 3, shape_start), shape_end)
            ]
            # Keys and tokens mixing letters and digits have special shapes, so never prune them.
            keep_mask = (n_tokens == 1) & (n_digits > 0) & (n_digits < end - start)
            keep_mask |= may_be_key[first] & (n_words == 1)
            keep_mask |= _meets_threshold(upper_bound, n_tokens * self._per_token)
            keep_mask &= is_alnum[end - 1]
            for span in zip(start[keep_mask].tolist(), end[keep_mask].tolist()):
                yield *span, n_tokens
            if n_tokens == 1:
                first, partial_scores = (
                    first[can_extend[first]],
                    partial_scores[can_extend[first]],
                )


class _RollingHash:
    """Polynomial rolling hash over arbitrary slices of a code point array."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverses = _hash_powers(len(codes).bit_length())
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + 1) * powers[: len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


class _WeightTable:
    """Lookup table of weight rows, keyed by string hash."""

    def __init__(self, rows: dict[str, np.ndarray], default: np.ndarray):
        offsets = np.cumsum([0, *map(len, rows)])
        self._index = pd.Index(
            _RollingHash(_to_code_points("".join(rows))).of(offsets[:-1], offsets[1:])
        )
        self._rows = np.array([*rows.values(), default], np.float32)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self._rows.take(self._index.get_indexer(hashes), axis=0)


def _max_lookahead_scores(gains: np.ndarray, tail_scores: np.ndarray) -> np.ndarray:
    """For each token, maximize cumulative gain plus tail score over its lookahead window."""
    max_scores = np.full_like(gains, -np.inf)
    window_sums = gains.copy()
    step = 1
    max_scores[:-1] = gains[:-1] + gains[1:] + tail_scores[1:]
    while step < MAX_ENTITY_TOKENS:
        np.maximum(
            max_scores[:-step],
            window_sums[:-step] + max_scores[step:],
            out=max_scores[:-step],
        )
        window_sums[:-step] = window_sums[:-step] + window_sums[step:]
        step *= 2
    return max_scores


def _meets_threshold(scores: np.ndarray, threshold: float) -> np.ndarray:
    mask = np.zeros(len(scores), bool)
    mask[np.flatnonzero(scores >= threshold) // scores.shape[1]] = True
    return mask


@cache
def _hash_powers(bits: int) -> list[np.ndarray]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return [np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases]


@cache
def _char_class_codes() -> np.ndarray:
    """Map each code point to its class: 9 (digit), A or a (letter), space, apostrophe, or itself."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    chars, classes = codes.view("<U1"), codes.copy()
    is_alnum = np.strings.isalnum(chars)
    classes[is_alnum] = ord("a")
    classes[is_alnum & np.strings.isupper(chars)] = ord("A")
    classes[np.strings.isdigit(chars)] = ord("9")
    classes[np.strings.isspace(chars)] = ord(" ")
    classes[ord("’")] = ord("'")
    return classes


@cache
def _char_class_table() -> str:
    return _char_class_codes().tobytes().decode("utf-32-le", "surrogatepass")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _fold_case(text: str) -> str:
    """Lower-case text with a length-preserving, context-independent character mapping."""
    return text.replace("İ", "i").replace("Σ", "σ").lower()


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[::2], boundaries[1::2]
