"""Test data and assertion helpers for the corpus tests. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.runtime import create_small_dataframe
from tests.support import get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row score size words fingerprint copies label count found _salt bucket keywords window "
    "component_id stays place lot"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate a text of random words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = ["ba", "ne", "ku", "ri", "fa", "zel", "wa", "gi", "ve", "hu"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(60, 1), "a"),
    (1, generate_text(60, 1), "a"),
    (2, generate_text(60, 1), "b"),
    (3, None, "a"),
    (4, "", None),
    (5, " \t\n", "b"),
    (None, generate_text(40, 2), "a"),
    (None, generate_text(40, 3), None),
    (None, None, None),
    (6, generate_text(30, 4), "a"),
    (6, generate_text(30, 5), "a"),
    (-7, "Ünï cødé 😀 İ \x00 汉字", "é"),
    (8, generate_text(70_000, 6), "b"),
    (9, "x" * 100_000, "b"),
]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_small_dataframe(
        spark, [(n, text, "web") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def make_edge_case_documents(spark: SparkSession, *extra_rows: tuple) -> DataFrame:
    """Create a DataFrame of edge-case documents.

    Covers nulls, blank and very long texts, duplicate rows and IDs, and conflicting column names.
    """
    return add_conflicting_columns(
        create_small_dataframe(spark, [*EDGE_CASE_ROWS, *extra_rows], DOCUMENTS_SCHEMA)
    )


def assert_one_row_per_input(rows: list) -> None:
    """Assert that the result has exactly one row for each row in ``EDGE_CASE_ROWS``."""
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(df) for node in ("Python", "Arrow", "Pandas")
    )
