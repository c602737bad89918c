"""Jobs that mine frequent itemsets and association rules from a file with one basket per line."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators import itemsets, rules
from affinity.runtime import run_concurrently, parallelism
from affinity.sources.text_files import TextFiles
from affinity.workspace import Workspace

log = logging.getLogger(__name__)

ITEMSET_TABLE = "basket_itemsets"
RULE_TABLE = "basket_rules"


def parse_baskets(lines_df: DataFrame) -> DataFrame:
    """Replace the ``line`` column with an array of its distinct ``items``."""
    return lines_df.withColumn("items", itemsets.parse_items(F.col("line"))).drop(
        "line"
    )


def format_itemsets(itemsets_df: DataFrame) -> DataFrame:
    """Replace the sorted ``items`` array with an ``itemset`` string and its size, ``n_goods``."""
    itemset_cols = _format_items("items").alias("itemset"), F.size("items").alias(
        "n_goods"
    )
    return itemsets_df.select(*itemset_cols, "*").drop("items")


def frequent_sets(files: TextFiles, min_support: float, partitions: int) -> DataFrame:
    """Return the itemsets that occur in at least a ``min_support`` fraction of the baskets."""
    return format_itemsets(
        itemsets.mine(parse_baskets(files.lines()), min_support, partitions).sets
    )


def mine_rules(
    workspace: Workspace,
    files: TextFiles,
    min_support: float,
    min_confidence: float,
    partitions: int,
) -> DataFrame:
    """Save the frequent itemsets and association rules, and return the rules with their count."""
    frequent_itemsets = itemsets.mine(
        parse_baskets(files.lines()), min_support, partitions
    )
    rules_df = rules.generate_rules(frequent_itemsets, min_confidence).withColumn(
        "antecedent", _format_items("antecedent")
    )
    stored_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.store(RULE_TABLE, rules_df),
        lambda: workspace.table(ITEMSET_TABLE).overwrite(
            format_itemsets(frequent_itemsets.sets)
        ),
    )
    n_rules = stored_df.count()
    log.info("%d rules from %d baskets", n_rules, frequent_itemsets.n_baskets)
    return stored_df.withColumn("n_rules", F.lit(n_rules).cast("bigint"))


def validate_rules(
    files: TextFiles,
    min_support: float,
    min_confidence: float,
    training_tenths: int = 7,
) -> DataFrame:
    """Mine rules from ``training_tenths`` of every ten baskets and validate them on the rest."""
    baskets_df = parse_baskets(files.numbered_lines())
    is_train = F.pmod("line_no", F.lit(10)) < training_tenths
    frequent_itemsets = itemsets.mine(
        baskets_df.filter(is_train), min_support, parallelism(files.spark)
    )
    metrics_df = rules.RuleMatcher(
        rules.generate_rules(frequent_itemsets, min_confidence)
    ).validate(baskets_df.filter(~is_train))
    meets_confidence = (F.col("test_confidence") >= min_confidence).eqNullSafe(True)
    result_df = metrics_df.withColumns(
        {"antecedent": _format_items("antecedent"), "holds": meets_confidence}
    )
    return result_df.withColumnRenamed("confidence", "train_confidence")


def load_rules(workspace: Workspace) -> rules.RuleMatcher:
    """Load the saved association rules into a ``RuleMatcher``."""
    rules_df = workspace.read(RULE_TABLE)
    return rules.RuleMatcher(
        rules_df.withColumn("antecedent", F.split("antecedent", " "))
    )


def _format_items(items_col: str) -> Column:
    return F.array_join(items_col, " ")
