from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from affinity.llm.pii_patterns import pattern_spans
from tests.llm.support import make_edge_case_documents
from tests.support import fetch_sql_rows


def test_output_is_filtered_deduplicated_and_redacted(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    original_texts = dict(
        fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    )
    toxic_ids = {
        row[0]
        for row in fetch_sql_rows(
            small_dir, "SELECT doc_id FROM labels WHERE toxic = 1"
        )
    }
    items = [
        text for (text,) in fetch_sql_rows(small_dir, "SELECT text FROM benchmark")
    ]
    copy_counts = Counter(row.doc_id for row in rows)
    assert len(copy_counts) > 400 and 1 < max(copy_counts.values()) <= 3
    assert len(toxic_ids & copy_counts.keys()) <= 0.05 * len(toxic_ids)
    assert len({original_texts[doc_id] for doc_id in copy_counts}) == len(copy_counts)
    assert any("[EMAIL]" in row.text for row in rows)
    for row in rows:
        assert not pattern_spans(row.text) and not any(
            item in row.text for item in items
        )
        assert row.n_chars == len(row.text)
        assert row.text == original_texts[row.doc_id] or "[" in row.text


@pytest.mark.parametrize(("n_rows", "kept"), [(14, [14, 9, 9, 9]), (0, [0] * 4)])
def test_all_stages_handle_edge_case_rows_and_empty_table(
    spark, tiny_dir, tmp_path, n_rows, kept
):
    docs = (
        make_edge_case_documents(spark)
        .limit(n_rows)
        .withColumn("n_chars", F.lit(None).cast("long"))
    )
    input_dtypes, row_counts = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, tiny_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        row_counts.append(docs.count())
    assert row_counts[:-1] == kept and docs.dtypes == [
        *input_dtypes,
        ("copy_no", "int"),
    ]
