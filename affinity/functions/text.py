"""Tokenization, feature hashing and TF-IDF weighting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinity.functions.binding import let

NUM_HASH_BUCKETS = 500_000
ASCII_WHITE_SPACE = r"[\x09-\x0D\x20]+"


def tokens(text: Column) -> Column:
    """Lowercase the text and split it on ASCII whitespace; null text yields an empty array."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), ASCII_WHITE_SPACE), ""
    )


def extract_terms(text: Column, n_buckets: int | None) -> Column:
    """Tokenize the text and, if ``n_buckets`` is set, hash each token into ``[0, n_buckets)``."""
    if n_buckets is None:
        return tokens(text)
    return F.transform(
        tokens(text), lambda term: F.pmod(F.xxhash64(term), n_buckets).cast("int")
    )


def count_terms(terms: Column) -> Column:
    """Return term frequencies as an array of (``term``, ``tf``) structs in ascending term order.

    Run-length encoding the sorted array within each row avoids shuffling every token.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        def is_run_end(index: Column) -> Column:
            return ~F.get(sorted_terms, index).eqNullSafe(
                F.get(sorted_terms, index + 1)
            )

        run_ends = F.filter(F.sequence(F.lit(0), F.size(sorted_terms)), is_run_end)
        return let(run_ends, lambda ends: compute_run_lengths(sorted_terms, ends))

    def compute_run_lengths(sorted_terms: Column, ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, run_index: F.struct(
                F.get(sorted_terms, end).alias("term"),
                (end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))).alias("tf"),
            ),
        )

    return let(F.sort_array(terms), run_length_encode)


def inverse_document_frequency(doc_freq: Column, n_documents: Column | int) -> Column:
    """Return the smoothed IDF, ``ln((n_documents + 1) / (doc_freq + 1))``."""
    return F.log((n_documents + 1) / (doc_freq + 1))
