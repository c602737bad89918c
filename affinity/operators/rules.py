"""Single-consequent association rules and rule-based item suggestions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators.itemsets import FrequentItemsets
from affinity.operators.joins import LookupTable
from affinity.runtime import collect_if_within_limit, materialize_with_metrics

# Above this many distinct rule items, baskets are not pruned, so only identical baskets are
# deduplicated before matching.
_SMALL_ITEM_COUNT = 2_000


def generate_rules(
    frequent_itemsets: FrequentItemsets, min_confidence: float
) -> DataFrame:
    """Generate rules with ``antecedent``, ``consequent``, ``freq``, ``confidence`` and ``lift``."""
    itemsets = frequent_itemsets.sets
    candidates = itemsets.filter(F.size("items") > 1).withColumn(
        "consequent", F.explode("items")
    )
    candidates = candidates.withColumn(
        "antecedent", F.array_remove("items", F.col("consequent"))
    )
    antecedents = itemsets.toDF("antecedent", "antecedent_freq")
    consequents = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_freq")
    )
    confidence = F.col("freq") / F.col("antecedent_freq")
    lift = confidence * frequent_itemsets.n_baskets / F.col("consequent_freq")
    strong_rules = candidates.join(antecedents, "antecedent").filter(
        confidence >= min_confidence
    )
    return strong_rules.join(consequents, "consequent").select(
        "antecedent",
        "consequent",
        "freq",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


class RuleMatcher:
    """Matches association rules against baskets.

    Baskets are pruned to the items that appear in the rules and deduplicated before matching. Rules
    are indexed by their first antecedent item, so each basket joins only to candidate rules.
    """

    def __init__(self, rules: DataFrame):
        join_key = F.col("antecedent")[0].alias("item")
        self._by_item = LookupTable(
            rules.select(join_key, "antecedent", "consequent", "confidence"), "item"
        )
        rule_items = F.explode(F.array_append("antecedent", F.col("consequent"))).alias(
            "item"
        )
        self._named = collect_if_within_limit(
            self._by_item.table.select(rule_items).distinct(), _SMALL_ITEM_COUNT
        )

    def suggestions(self, baskets: DataFrame, key_col: str) -> DataFrame:
        """Return ``suggested`` items not in each basket, with max ``confidence`` and ``n_rules``."""
        return (
            self._with_offers(baskets).select(key_col, F.inline("offers")).drop("doubt")
        )

    def best_suggestion(self, baskets: DataFrame, key_col: str) -> DataFrame:
        """Return each basket's ``n_suggestions`` and highest-confidence suggestion (null if none)."""
        n_suggestions = F.coalesce(F.array_size("offers"), F.lit(0)).alias(
            "n_suggestions"
        )
        suggestions_df = self._with_offers(baskets).withColumn(
            "best", F.array_min("offers")
        )
        return suggestions_df.select(
            key_col, n_suggestions, "best.suggested", "best.confidence"
        )

    def validate(self, baskets: DataFrame) -> DataFrame:
        """Compute each rule's ``test_confidence`` and ``test_lift`` on held-out baskets.

        ``n_applicable`` counts the baskets that contain the antecedent, and ``n_confirmed`` those
        that also contain the consequent. Undefined metrics are null.
        """
        basket_counts, (n_baskets,) = materialize_with_metrics(
            self._reduced(baskets).groupBy("items").count(), n_baskets=F.sum("count")
        )
        basket_items = basket_counts.withColumn("item", F.explode("items"))
        confirmed_count = F.when(
            F.array_contains("items", F.col("consequent")), F.col("count")
        )
        matched_df = self._by_item.attach(basket_items).filter(_matches_antecedent())
        rule_counts = matched_df.groupBy("antecedent", "consequent").agg(
            F.sum("count").alias("n_applicable"),
            F.sum(confirmed_count).alias("n_confirmed"),
        )
        item_counts = basket_items.groupBy(F.col("item").alias("consequent")).agg(
            F.sum("count").alias("n")
        )
        rule_stats = self._by_item.table.join(
            rule_counts, ["antecedent", "consequent"], "left"
        )
        rule_stats = rule_stats.join(item_counts, "consequent", "left").fillna(0)
        confidence = F.try_divide("n_confirmed", "n_applicable")
        return rule_stats.select(
            *("antecedent", "consequent", "confidence", "n_applicable", "n_confirmed"),
            confidence.alias("test_confidence"),
            F.try_divide(confidence * n_baskets, "n").alias("test_lift"),
        )

    def _reduced(self, baskets: DataFrame) -> DataFrame:
        relevant_items = F.col("items")
        if self._named is not None:
            relevant_items = F.filter(
                relevant_items,
                lambda item: item.isin([row.item for row in self._named]),
            )
        return baskets.withColumn("items", F.sort_array(relevant_items))

    def _with_offers(self, baskets: DataFrame) -> DataFrame:
        """Add an ``offers`` array with one entry per suggested item, or null if no rule fires."""
        pruned_baskets = self._reduced(baskets)
        basket_items = (
            pruned_baskets.select("items")
            .distinct()
            .withColumn("item", F.explode_outer("items"))
        )
        sort_key = (-F.col("confidence")).alias("doubt")
        suggestion = F.struct(sort_key, "suggested", "confidence", "n_rules")
        suggestions_df = (
            self._by_item.attach(basket_items)
            .filter(
                ~F.array_contains("items", F.col("consequent")) & _matches_antecedent()
            )
            .groupBy("items", F.col("consequent").alias("suggested"))
            .agg(F.max("confidence").alias("confidence"), F.count("*").alias("n_rules"))
            .groupBy("items")
            .agg(F.collect_list(suggestion).alias("offers"))
        )
        return LookupTable(suggestions_df, "items").attach(pruned_baskets, "left")


def _matches_antecedent() -> Column:
    """Check whether a basket contains the full antecedent, assuming its first item already matched."""
    contains_last = F.array_contains("items", F.element_at("antecedent", -1))
    # The set difference is much more expensive than the other checks, so evaluate it last.
    contains_rest = (F.size("antecedent") <= 2) | (
        F.size(F.array_except("antecedent", "items")) == 0
    )
    return contains_last & contains_rest
