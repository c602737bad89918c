"""Market basket queries for frequent itemsets, association rules and item suggestions."""

from pyspark.sql import DataFrame, SparkSession

from affinity.jobs import baskets
from affinity.operators import itemsets, rules
from affinity.runtime import materialize, parallelism, repartition_small_scan
from affinity.sources.inputs import read_input
from affinity.streaming import feeds, scoring
from affinity.workspace import Workspace

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.5
SUPPORT_MARGIN = 0.002


def basket_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets and their counts from the basket file."""
    files = Workspace.fresh(spark, data_dir).as_text_files("basket_lines")
    return baskets.frequent_sets(files, MIN_SUPPORT, parallelism(spark))


def basket_itemsets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from a sample and verify their support against all baskets."""
    frequent_itemsets = itemsets.mine_with_sampling(
        _read_baskets(spark, data_dir), "line_no", MIN_SUPPORT, SUPPORT_MARGIN
    )
    return baskets.format_itemsets(frequent_itemsets)


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from the basket file and store them for later suggestions."""
    return _mine_rules(Workspace.fresh(spark, data_dir))


def basket_rules_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from 70% of the baskets and evaluate them on the remaining 30%."""
    files = Workspace.fresh(spark, data_dir).as_text_files("basket_lines")
    return baskets.validate_rules(files, MIN_SUPPORT, MIN_CONFIDENCE)


def basket_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items suggested by the association rules, deduplicated per basket."""
    baskets_df = materialize(_read_baskets(spark, data_dir))
    association_rules = rules.generate_rules(
        itemsets.mine(baskets_df, MIN_SUPPORT), MIN_CONFIDENCE
    )
    return rules.RuleMatcher(association_rules).suggestions(baskets_df, "line_no")


def basket_suggestions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all baskets as a stream and return the top suggested item for each."""
    workspace = Workspace.fresh(spark, data_dir)
    _mine_rules(workspace)
    feeds.replay(workspace, "basket_lines", scoring.suggest_goods)
    return workspace.read(scoring.SUGGESTION_TABLE).drop("batch_no")


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.parse_baskets(
        repartition_small_scan(read_input(spark, data_dir, "basket_lines"))
    )


def _mine_rules(workspace: Workspace) -> DataFrame:
    files = workspace.as_text_files("basket_lines")
    num_partitions = parallelism(workspace.spark)
    return baskets.mine_rules(
        workspace, files, MIN_SUPPORT, MIN_CONFIDENCE, num_partitions
    )
