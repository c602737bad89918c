"""A binary decision tree classifier on TF-IDF features, trained from sparse term counts.

Spark ML's tree learner stores a bin index for every feature of every row, which does not scale to
a full vocabulary or 500,000 hash buckets. Here each level takes one aggregation over nonzero terms.
A term's weight is its count times a constant, so bin boundaries come from its observed counts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from textwrap import indent
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from affinity.functions.numbers import double_array, integer_array
from affinity.functions.text import count_terms, extract_terms
from affinity.operators.joins import LookupTable
from affinity.runtime import materialize_with_metrics, create_small_dataframe

ROOT = 1

_MODEL_SCHEMA = "node int, n_rows long, n_positive long, term string, min_count int, idf double, slots int"


class Node(NamedTuple):
    n_rows: int
    n_positive: int

    @property
    def predicted(self) -> int:
        return int(2 * self.n_positive > self.n_rows)


class Split(NamedTuple):
    """A split that routes documents with at least ``min_count`` occurrences of ``term`` right."""

    term: str | int
    min_count: int


@dataclass
class Tree:
    """A heap-indexed decision tree: node n has left child 2n and right child 2n + 1."""

    slots: int | None
    nodes: dict[int, Node]
    splits: dict[int, Split] = field(default_factory=dict)
    idf: dict[str | int, float] = field(default_factory=dict)

    def predict(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add a ``predicted`` column with the class label, 0 or 1."""
        features_df = documents.withColumn(
            "counts", _term_count_map(text_col, self.slots)
        )
        prediction = self.descend(lambda leaf: self.nodes[leaf].predicted)
        return features_df.withColumn("predicted", prediction).drop("counts")

    def explain(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add each document's ``leaf_no``, the leaf's training ``positive_share`` and ``predicted``."""
        features_df = documents.withColumn(
            "counts", _term_count_map(text_col, self.slots)
        )
        routed_df = features_df.withColumn(
            "leaf_no", self.descend(lambda leaf: leaf)
        ).drop("counts")
        positive_rates = double_array(
            node.n_positive / max(node.n_rows, 1) for node in self.nodes.values()
        )
        positive_rate = F.element_at(
            F.map_from_arrays(integer_array(self.nodes), positive_rates),
            F.col("leaf_no"),
        )
        return routed_df.withColumns(
            {
                "positive_share": positive_rate,
                "predicted": (positive_rate > 0.5).cast("int"),
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the nodes, the IDF of their split terms and a text description to a new directory."""
        split_fields = {
            n: (str(term), count, self.idf[term])
            for n, (term, count) in self.splits.items()
        }
        rows = [
            (n, *node, *split_fields.get(n, [None] * 3), self.slots)
            for n, node in self.nodes.items()
        ]
        create_small_dataframe(spark, rows, _MODEL_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/nodes"
        )
        description = create_small_dataframe(spark, [[self.describe()]], "text string")
        description.coalesce(1).write.text(f"{folder}/description")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tree":
        rows = spark.read.schema(_MODEL_SCHEMA).parquet(f"{folder}/nodes").collect()
        tree = cls(
            rows[0].slots, {row.node: Node(row.n_rows, row.n_positive) for row in rows}
        )
        for row in rows:
            if row.term is not None:
                term = int(row.term) if tree.slots else row.term
                tree.splits[row.node], tree.idf[term] = (
                    Split(term, row.min_count),
                    row.idf,
                )
        return tree

    def descend(self, leaf_fn: Callable[[int], int], number: int = ROOT) -> Column:
        """Build an expression that routes a row by its term ``counts`` and returns ``leaf_fn(leaf)``."""
        if number not in self.splits:
            return F.lit(leaf_fn(number))
        term, min_count = self.splits[number]
        goes_right = F.try_element_at("counts", F.lit(term)) >= min_count
        left, right = (self.descend(leaf_fn, 2 * number + side) for side in (0, 1))
        return F.when(goes_right, right).otherwise(left)

    def threshold(self, number: int) -> float:
        """Return an internal node's TF-IDF threshold; values at or below it go left."""
        term, min_count = self.splits[number]
        return (min_count - 0.5) * self.idf[term]

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its split condition (null for leaves) and class counts."""
        split_fields = {
            n: (str(split.term), self.threshold(n)) for n, split in self.splits.items()
        }
        rows = [
            (number, *split_fields.get(number, (None, None)), *node, node.predicted)
            for number, node in sorted(self.nodes.items())
        ]
        schema = "node_no int, term string, threshold double, n_lines bigint, n_positive bigint"
        return create_small_dataframe(spark, rows, f"{schema}, predicted int")

    def describe(self, number: int = ROOT) -> str:
        """Render the tree as indented text."""
        node = self.nodes[number]
        if number not in self.splits:
            return f"predict {node.predicted} ({node.n_positive} of {node.n_rows} positive)"
        feature = f"{'slot' if self.slots else 'term'} {self.splits[number].term!r}"
        left, right = (
            indent(self.describe(2 * number + side), "  ") for side in (0, 1)
        )
        return f"if {feature} <= {self.threshold(number):.4f}:\n{left}\nelse:\n{right}"


def fit(
    documents: DataFrame,
    text_col: str,
    n_buckets: int | None = None,
    depth: int = 5,
    max_bins: int = 32,
) -> Tree:
    """Train a decision tree using Gini impurity on documents whose ``label`` is 0 or 1."""
    rows, root_stats = materialize_with_metrics(
        documents.select("label", _term_count_map(text_col, n_buckets).alias("counts")),
        n_rows=F.count("*"),
        n_positive=F.sum("label"),
    )
    boundaries = _compute_bin_boundaries(rows, max_bins)
    excluded_terms = []
    while True:
        tree = Tree(n_buckets, {ROOT: Node(*root_stats)})
        for level in range(depth):
            _grow_level(tree, rows, level, boundaries, excluded_terms)
        tree.idf = _compute_idf(
            rows,
            root_stats.n_rows,
            sorted({split.term for split in tree.splits.values()}),
        )
        if all(tree.idf.values()):
            return tree
        # A term in every document has zero TF-IDF regardless of its count. Such terms are so rarely
        # chosen for a split that retraining is cheaper than filtering them out up front.
        excluded_terms += [term for term, idf in tree.idf.items() if idf == 0]


def _compute_bin_boundaries(rows: DataFrame, max_bins: int) -> LookupTable:
    """Compute the lower bin boundaries of each ``term``, spaced evenly over its distinct counts.

    Terms whose counts are all below ``max_bins`` are omitted, as each count gets its own bin.
    """
    repeated_terms = rows.select(F.explode("counts").alias("term", "tf")).filter(
        "tf > 1"
    )
    distinct_counts = F.sort_array(F.array_append(F.collect_set("tf"), 1)).alias(
        "observed"
    )
    terms_to_bin = (
        repeated_terms.groupBy("term")
        .agg(distinct_counts)
        .filter(F.array_max("observed") >= max_bins)
    )
    step = F.size("observed") / (max_bins - 1)
    bin_indices = F.sequence(F.lit(0), F.lit(max_bins - 2))
    boundaries = F.transform(
        bin_indices, lambda i: F.get("observed", (i * step).cast("int"))
    )
    return LookupTable(
        terms_to_bin.select("term", F.array_distinct(boundaries).alias("cuts")), "term"
    )


def _grow_level(
    tree: Tree,
    rows: DataFrame,
    level: int,
    boundaries: LookupTable,
    excluded_terms: list,
) -> None:
    """Split each impure node at the given level if doing so reduces impurity."""
    impure_nodes = {
        number: node
        for number, node in tree.nodes.items()
        if number >> level == ROOT and 0 < node.n_positive < node.n_rows
    }
    if not impure_nodes:
        return
    routed_df = rows.withColumn("node", tree.descend(lambda leaf: leaf))
    for split in _find_best_splits(routed_df, impure_nodes, boundaries, excluded_terms):
        n_rows, n_positive = impure_nodes[split.node]
        tree.splits[split.node] = Split(split.term, split.min_count)
        tree.nodes[2 * split.node] = Node(n_rows - split.n, n_positive - split.positive)
        tree.nodes[2 * split.node + 1] = Node(split.n, split.positive)


def _term_count_map(text_col: str, n_buckets: int | None) -> Column:
    return F.map_from_entries(count_terms(extract_terms(F.col(text_col), n_buckets)))


def _find_best_splits(
    rows: DataFrame,
    nodes: dict[int, Node],
    boundaries: LookupTable,
    excluded_terms: list,
) -> list[Row]:
    """Return the lowest-impurity split and its right-child counts for each node that can be improved."""
    node_terms = rows.filter(F.col("node").isin(list(nodes)))
    node_terms = node_terms.select(
        "node", "label", F.explode("counts").alias("term", "tf")
    )
    boundaries_met = F.filter("cuts", lambda boundary: boundary <= F.col("tf"))
    min_count = F.explode(F.coalesce(boundaries_met, F.sequence(F.lit(1), "tf")))
    candidates = boundaries.attach(node_terms, "left").filter(
        ~F.col("term").isin(excluded_terms)
    )
    candidates = candidates.withColumn("min_count", min_count)
    right_counts = candidates.groupBy("node", "term", "min_count").agg(
        F.count("*").alias("n"), F.sum("label").alias("positive")
    )

    def get_node_stat(stat_name: str) -> Column:
        values = double_array(getattr(node, stat_name) for node in nodes.values())
        return F.element_at(
            F.map_from_arrays(integer_array(nodes), values), F.col("node")
        )

    right_n = F.col("n").cast("double")
    right_positive = F.col("positive").cast("double")
    left_n = get_node_stat("n_rows") - right_n
    left_positive = get_node_stat("n_positive") - right_positive
    impurity = (
        right_positive * (right_n - right_positive) / right_n
        + left_positive * (left_n - left_positive) / left_n
    )
    valid_splits = right_counts.filter(
        right_positive * left_n != left_positive * right_n
    )
    best_split = F.min(F.struct(impurity, "term", "min_count", "n", "positive")).alias(
        "best"
    )
    return (
        valid_splits.groupBy("node").agg(best_split).select("node", "best.*").collect()
    )


def _compute_idf(rows: DataFrame, n_rows: int, terms: list) -> dict:
    if not terms:
        return {}
    doc_freqs = rows.agg(
        *(F.count_if(F.map_contains_key("counts", term)) for term in terms)
    ).first()
    return {
        term: math.log((n_rows + 1) / (doc_freq + 1))
        for term, doc_freq in zip(terms, doc_freqs)
    }
