"""Tests for binary text classifiers trained on the labelled lines."""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from affinity.jobs import texts as jobs
from affinity.operators import linear, tree
from affinity.plans import texts, texts_sql
from affinity.plans.common_sql import tfidf
from affinity.runtime import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
    write_input,
)


def compute_baseline_error(labels: list[int]) -> float:
    return min(np.mean(labels), 1 - np.mean(labels))


def compute_impurity(n_samples: int, n_positive: int) -> Fraction:
    return Fraction(n_positive * (n_samples - n_positive), n_samples)


def test_parsing_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        texts.labelled_lines_parse(spark, data_dir), data_dir, texts_sql.VALID_LINES
    )


@pytest.mark.parametrize("query", [texts.text_tree_job, texts.text_svm_job])
def test_model_beats_majority_baseline_on_test_set(spark, small_dir, query):
    rows = sorted(query(spark, small_dir).collect())
    test_rows = [row for row in rows if row.subset == "test"]
    (reported_error,) = {row[-1] for row in test_rows}
    lines = sorted(fetch_sql_rows(small_dir, texts_sql.VALID_LINES))
    assert [row[:2] for row in rows] == [line[:2] for line in lines]
    assert len(test_rows) == pytest.approx(
        0.3 * len(rows), abs=2.5 * math.sqrt(len(rows))
    )
    assert reported_error == pytest.approx(
        np.mean([row.label != row.predicted for row in test_rows])
    )
    assert reported_error < 0.75 * compute_baseline_error([row.label for row in rows])


def test_all_three_classifiers_beat_majority_baseline(spark, small_dir):
    lines = fetch_sql_rows(small_dir, texts_sql.VALID_LINES)
    rows = texts.text_classifier_comparison(spark, small_dir).collect()
    assert len(rows) == 6
    for row in rows:
        labels = [
            label
            for line_no, label, _ in lines
            if (line_no % 10 < 7) == (row.subset == "train")
        ]
        assert (row.n_lines, row.n_positive) == (len(labels), sum(labels))
        assert (
            row.error_rate == (row.false_positives + row.false_negatives) / row.n_lines
        )
        assert row.error_rate < 0.75 * compute_baseline_error(labels)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_node_counts_match_reported_splits(spark, request, folder):
    folder = request.getfixturevalue(folder)
    nodes = {row.node_no: row for row in texts.text_tree_nodes(spark, folder).collect()}
    tfidf_rows = fetch_sql_rows(folder, tfidf(texts_sql.VALID_LINES, "line_no", "body"))
    weights = {(line_no, term): weight for line_no, term, *_, weight in tfidf_rows}
    labels_by_node = defaultdict(list)
    for line_no, label, _ in fetch_sql_rows(folder, texts_sql.VALID_LINES):
        node_no = tree.ROOT
        labels_by_node[node_no].append(label)
        while (node := nodes[node_no]).term is not None:
            node_no = 2 * node_no + (
                weights.get((line_no, node.term), 0) > node.threshold
            )
            labels_by_node[node_no].append(label)
    counts = {
        node_no: (node.n_lines, node.n_positive) for node_no, node in nodes.items()
    }
    assert counts == {
        node_no: (len(labels), sum(labels))
        for node_no, labels in labels_by_node.items()
    }
    assert 1 < max(nodes) < 64
    for node_no in (
        node_no for node_no, node in nodes.items() if node.term is not None
    ):
        left_impurity, right_impurity = (
            compute_impurity(*counts[2 * node_no + side]) for side in (0, 1)
        )
        assert left_impurity + right_impurity < compute_impurity(*counts[node_no])


def test_tree_splits_on_term_count_and_ignores_zero_weight_terms(spark):
    rows = [(0, "all b"), (0, "all"), (1, "all all b b"), (1, "b all B all b")]
    documents_df = create_small_dataframe(spark, rows, "label int, body string")
    model = tree.fit(documents_df, "body")
    assert model.splits == {tree.ROOT: tree.Split("b", 2)}
    assert model.predict(documents_df, "body").filter("predicted <> label").isEmpty()


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(1, " "), (1, None), (0, "")]])
@pytest.mark.parametrize("learner", [tree, linear])
def test_predicts_majority_class_for_degenerate_training_data(spark, learner, rows):
    documents_df = create_small_dataframe(spark, rows, "label int, body string")
    predictions_df = learner.fit(documents_df, "body").predict(documents_df, "body")
    assert collect_sorted_rows(predictions_df.select("predicted").distinct()) == [(1,)]


def test_linear_classifier_supports_arbitrary_labels_and_ignores_word_order(spark):
    labels = {"weld": -0.5, "paint": 3.0, "焊接": 12.0}
    rows = [
        (label, f"{word} job{n}") for word, label in labels.items() for n in range(8)
    ]
    schema = "label double, body string"
    model = linear.fit(
        create_small_dataframe(spark, [*rows, (3.0, None), (3.0, " ")], schema), "body"
    )
    test_rows = [(label, f"{word} new") for word, label in labels.items()]
    test_rows += [(label, f"NEW\t{word.upper()}") for word, label in labels.items()]
    predictions_df = (
        model.predict(create_small_dataframe(spark, test_rows, schema), "body")
        .drop("body")
        .distinct()
    )
    assert [
        (label, predicted)
        for label, _, predicted in collect_sorted_rows(predictions_df)
    ] == [(label, label) for label in labels.values()]


def test_train_tree_quarantines_invalid_lines_and_saves_description(spark, workspace):
    predictions_df = jobs.train_tree(
        workspace, workspace.as_text_files("labelled_lines")
    )
    lines_df = workspace.read("labelled_lines")
    rejected_df = workspace.read("labelled_lines_quarantine")
    assert collect_sorted_rows(rejected_df.drop("reason")) == collect_sorted_rows(
        lines_df.join(predictions_df, "line_no", "left_anti")
    )
    description_df = spark.read.text(
        f"{workspace.model(jobs.TREE_MODEL).latest()}/description"
    )
    assert description_df.first().value.startswith("if slot")


def test_tree_splits_on_high_counts_and_round_trips(spark, tmp_path):
    rows = [(label, "spam " * count) for label, count in [(0, 40), (1, 80), (0, 0)] * 5]
    documents_df = create_small_dataframe(spark, rows, "label int, body string")
    for n_features in (None, 1000):
        model = tree.fit(documents_df, "body", n_features)
        assert [split.min_count for split in model.splits.values()] == [80]
        model.save(spark, f"{tmp_path}/{n_features}")
        assert tree.Tree.load(spark, f"{tmp_path}/{n_features}") == model


def test_reloaded_tree_classifies_all_lines_with_text(spark, small_dir):
    rows = texts.text_tree_score_job(spark, small_dir).collect()
    nonempty_text_sql = (
        "SELECT line_no FROM labelled_lines WHERE split_part(line, ',', 2) <> ''"
    )
    labels = {
        line_no: label
        for line_no, label, _ in fetch_sql_rows(small_dir, texts_sql.VALID_LINES)
    }
    expected = [
        (line_no, labels.get(line_no))
        for (line_no,) in fetch_sql_rows(small_dir, nonempty_text_sql)
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    train_labels_by_leaf = defaultdict(list)
    for row in rows:
        train_labels_by_leaf[row.leaf_no] += [row.label] * (row.subset == "train")
    for row in rows:
        assert row.positive_share == pytest.approx(
            np.mean(train_labels_by_leaf[row.leaf_no])
        )
        assert (row.predicted, row.subset == "new") == (
            row.positive_share > 0.5,
            row.label is None,
        )
    test_rows = [row for row in rows if row.subset == "test"]
    error_rate = np.mean([row.label != row.predicted for row in test_rows])
    assert error_rate < 0.75 * compute_baseline_error([row.label for row in test_rows])


def test_tree_scoring_returns_empty_without_training_data(spark, tmp_path):
    write_input(tmp_path, "labelled_lines", [(1, "?,new"), (8, "1,held out")])
    assert texts.text_tree_score_job(spark, str(tmp_path)).isEmpty()
