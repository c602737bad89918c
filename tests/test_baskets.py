"""Tests for frequent itemsets, association rules and basket suggestions."""

import pytest

from affinity.jobs import baskets as jobs
from affinity.operators import itemsets, joins
from affinity.plans import baskets, baskets_sql
from affinity.runtime import create_small_dataframe
from tests.support import (
    parametrize_with_sql,
    assert_matches_sql,
    collect_sorted_rows,
    write_input,
)


@parametrize_with_sql(
    {
        baskets.basket_itemsets_job: baskets_sql.FREQUENT_ITEMSETS,
        baskets.basket_itemsets_approx: baskets_sql.EXACT_SUPPORTS,
        baskets.basket_rules_job: baskets_sql.RULES,
        baskets.basket_rules_validate_job: baskets_sql.RULE_HOLDOUT_METRICS,
        baskets.basket_rule_suggestions: baskets_sql.SUGGESTIONS,
        baskets.basket_suggestions_stream: baskets_sql.BEST_SUGGESTION,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_fp_growth_fallback_produces_same_rules(spark, data_dir, configure):
    configure(itemsets.MAX_CANDIDATES, 10)
    assert_matches_sql(
        baskets.basket_rules_job(spark, data_dir), data_dir, baskets_sql.RULES
    )


@pytest.mark.parametrize("max_candidates", [100_000, 2_000])
def test_mines_itemsets_of_any_size(spark, configure, max_candidates):
    configure(itemsets.MAX_CANDIDATES, max_candidates)
    df = create_small_dataframe(
        spark, [[list(range(13))]] * 2 + [[[0, 99]]], "items array<int>"
    )
    itemsets_df = itemsets.mine(df, 0.5).sets
    assert collect_sorted_rows(itemsets_df.groupBy("freq").count()) == [
        (2, 2**13 - 2),
        (3, 1),
    ]


def test_suggestions_match_when_rules_exceed_broadcast_threshold(
    spark, odd_dir, configure
):
    configure(joins.BROADCAST_BYTES, 0)
    configure(joins.ROWS_PER_SALT, 50)
    suggestions_df = baskets.basket_rule_suggestions(spark, odd_dir)
    assert_matches_sql(suggestions_df, odd_dir, baskets_sql.SUGGESTIONS)


def test_min_support_count_is_exact():
    assert [itemsets.min_support_count(0.01, n) for n in (0, 699, 700, 701)] == [
        1,
        7,
        7,
        8,
    ]
    with pytest.raises(ValueError):
        itemsets.min_support_count(5, 100)


def test_sampling_separates_itemsets_above_and_below_support_margin(spark):
    df = spark.range(2_000_000).selectExpr(
        "id",
        "array_compact(array(if(id % 1000 < 12, 'over', null), if(id % 1000 > 992, 'under', null),"
        " if(id % 1000 < 40, 'common', null))) AS items",
    )
    itemsets_df = itemsets.mine_with_sampling(df, "id", min_support=0.01, margin=0.002)
    supports = {
        " ".join(items): support for items, support in collect_sorted_rows(itemsets_df)
    }
    assert supports == pytest.approx(
        {"common": 0.04, "over": 0.012, "common over": 0.012}
    )


@pytest.mark.parametrize(("share", "n_passes"), [(0.5, 1), (0.0, 5)])
def test_sample_fraction_affects_scan_count_but_not_results(
    spark, monkeypatch, share, n_passes
):
    df = spark.range(400).selectExpr(
        "id", "sequence(id % 2 * 6, id % 2 * 6 + 5) AS items"
    )
    full_scan_flags = []
    original_count = itemsets._count

    def count_spy(baskets, *args):
        full_scan_flags.append(baskets is df)
        return original_count(baskets, *args)

    monkeypatch.setattr(itemsets, "_count", count_spy)
    monkeypatch.setattr(itemsets, "_WORTH_GUESSING", 0)
    itemsets_df = itemsets.mine_with_sampling(df, "id", 0.4, margin=0.1, share=share)
    assert collect_sorted_rows(itemsets_df.groupBy("support").count()) == [
        (0.5, 2 * 63)
    ]
    assert sum(full_scan_flags) == n_passes


def test_rule_without_holdout_coverage_fails_validation(spark, tmp_path):
    lines = {0: "a b", 1: "b a a", 2: "c d", -3: "a", 8: "a b", 9: "", 19: "a"}
    write_input(tmp_path, "basket_lines", lines.items())
    assert collect_sorted_rows(
        baskets.basket_rules_validate_job(spark, str(tmp_path))
    ) == [
        ("a", "b", 1.0, 3, 1, 1 / 3, 4 / 3, False),
        ("b", "a", 1.0, 1, 1, 1.0, 4 / 3, True),
        ("c", "d", 1.0, 0, 0, None, None, False),
        ("d", "c", 1.0, 0, 0, None, None, False),
    ]


def test_mine_rules_writes_itemset_and_rule_tables(workspace, odd_dir):
    jobs.mine_rules(
        workspace, workspace.as_text_files("basket_lines"), 0.01, 0.5, partitions=2
    )
    assert_matches_sql(
        workspace.read(jobs.ITEMSET_TABLE), odd_dir, baskets_sql.FREQUENT_ITEMSETS
    )
    assert ("pair", "rare", 7, 1.0, 100.0) in collect_sorted_rows(
        workspace.read(jobs.RULE_TABLE)
    )
