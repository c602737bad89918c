"""Keyword profiles: arrays of (``keyword``, ``weight``) structs with unique keywords."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinity.functions.binding import let
from affinity.functions.parsing import decimal_value, field

PROFILE_TYPE = "array<struct<keyword: string, weight: double>>"


def empty_keywords() -> Column:
    return F.array().cast(PROFILE_TYPE)


def split_entries(words: Column) -> Column:
    """Split a ``keyword:weight,keyword:weight`` string into its non-empty entries."""
    return F.array_remove(F.split(F.coalesce(words, F.lit("")), ","), "")


def get_entry_error(entry: Column) -> Column:
    """Return the entry's validation error, or null if it is valid."""
    return F.when(_parse_keyword(entry) == "", "keyword is empty").when(
        _parse_weight(entry).isNull(), "weight is not a number"
    )


def declared_keywords(words: Column) -> Column:
    """Parse the valid entries into a profile, keeping the last occurrence of each keyword."""
    parsed = F.transform(
        split_entries(words),
        lambda entry: F.struct(_parse_keyword(entry), _parse_weight(entry)),
    )
    return deduplicate_keywords(
        F.filter(parsed, lambda e: (e.keyword != "") & e.weight.isNotNull())
    )


def deduplicate_keywords(entries: Column) -> Column:
    """Return the last entry for each keyword in the array, sorted by keyword."""

    def add_sort_key(entry: Column, index: Column) -> Column:
        return F.struct(
            entry.keyword.alias("keyword"), index.alias("place"), entry.alias("entry")
        )

    def keep_last_per_keyword(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda e, i: ~e.keyword.eqNullSafe(F.get(ordered, i + 1).keyword)
        )

    return let(
        F.sort_array(F.transform(entries, add_sort_key)), keep_last_per_keyword
    ).entry


def _parse_keyword(entry: Column) -> Column:
    return field(entry, 0, ":").alias("keyword")


def _parse_weight(entry: Column) -> Column:
    return decimal_value(field(entry, 1, ":")).alias("weight")
