from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from affinity.llm import mixing, queries, queries_sql
from affinity.runtime import create_small_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_one_row_per_input,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_matches_sql

ROTATION = mixing.round_robin_weights(5, 2, 1)


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def assert_near_targets(rows) -> None:
    for source_rows in group_by_source(rows).values():
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in source_rows
            if row.size
        )


def make_sized_documents(spark, n_docs: int, source_expr: str, word_count_expr: str):
    columns = (
        "id AS doc_id",
        f"repeat('w ', {word_count_expr}) AS text",
        f"string({source_expr}) AS source",
    )
    return spark.range(n_docs).selectExpr(*columns)


def test_source_mix_matches_sql_sizes_and_meets_targets(spark, small_dir):
    result = queries.source_mix(spark, small_dir)
    sizes = result.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes, small_dir, queries_sql.WORDS_PER_DOCUMENT_AND_SOURCE)
    assert_near_targets(result.collect())


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 60, "z": 510, "é": 320, None: 100}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    plan = mixing.plan_mix(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA), ROTATION
    )
    targets = {
        row.source: row.target for row in mixing.count_sampled_words(plan).collect()
    }
    assert targets == pytest.approx(
        {"B": 30, "a": 180, "z": 98.75, "é": 493.75, None: 197.5}
    )


def test_skewed_source_meets_targets_deterministically(spark):
    docs = make_sized_documents(spark, 9000, "if(id % 3 > 0, 0, id % 7)", "1 + id % 17")
    plans = (mixing.plan_mix(df, ROTATION) for df in (docs, docs.repartition(5)))
    first, second = (
        sorted(mixing.count_sampled_words(plan).collect()) for plan in plans
    )
    assert first == second and len(first) == 9000
    assert_near_targets(first)


def test_source_with_many_duplicate_rows_meets_target(spark):
    docs = make_sized_documents(
        spark, 900, "id % 3", "if(id % 3 = 1, 5, 4)"
    ).withColumn("note", F.col("doc_id"))
    docs = docs.withColumn("doc_id", F.when(F.col("source") == "0", F.col("doc_id")))
    plan = mixing.plan_mix(docs, ROTATION)
    rows = mixing.count_sampled_words(plan).collect()
    assert_near_targets(rows)
    first, second = (
        mixing.apply_mix(df, plan).collect() for df in (docs, docs.repartition(5))
    )
    assert sorted(first, key=repr) == sorted(second, key=repr)
    expected = Counter((row.source, n + 1) for row in rows for n in range(row.copies))
    assert Counter((row.source, row.copy_no) for row in first) == expected


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = make_sized_documents(spark, 6000, "id % 2", "if(id % 3 = 0, 20, 1)")
    plan = mixing.plan_mix(docs, mixing.weights_by_name({"0": 1}), share=0.15)
    sampling_rates = plan.groupBy("key.source", "size").agg(F.avg("copies")).collect()
    expected = {("0", 1): 0.3, ("0", 20): 0.3, ("1", 1): 0, ("1", 20): 0}
    assert {row[:2]: row[2] for row in sampling_rates} == pytest.approx(
        expected, abs=0.04
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, (20, None, "blank")).withColumn(
        "copy_no", F.lit("old")
    )
    plan = mixing.plan_mix(docs, ROTATION)
    rows = mixing.count_sampled_words(plan).collect()
    assert_one_row_per_input([row for row in rows if row.doc_id != 20])
    assert [row.target for row in rows if row.doc_id == 20] == [0]
    assert all(row.copies <= 3 and (row.size or not row.copies) for row in rows)
    mixed_docs = mixing.apply_mix(docs, plan)
    assert mixed_docs.columns == docs.columns
    expected = Counter(
        (row.doc_id, n + 1, "key") for row in rows for n in range(row.copies)
    )
    assert Counter(mixed_docs.select("doc_id", "copy_no", "key").collect()) == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    plan = mixing.plan_mix(docs, ROTATION)
    assert [row.taken for row in mixing.count_sampled_words(plan).collect()] == [
        0
    ] * len(texts)
    assert mixing.apply_mix(docs, plan).count() == 0
