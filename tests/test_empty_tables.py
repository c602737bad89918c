"""Tests that empty input tables produce empty results, including for queries that fit a model."""

import pytest

from affinity.plans import articles, baskets, buses, keywords, matching, stores
from affinity.sources.inputs import SCHEMAS
from tests.support import collect_sorted_rows, write_input


@pytest.fixture
def empty_dir(spark, tmp_path) -> str:
    for name in SCHEMAS:
        write_input(tmp_path, name, [])
    return str(tmp_path)


@pytest.mark.parametrize(
    "query",
    [
        articles.article_bayes_score_job,
        articles.article_svm_multiclass,
        baskets.basket_rule_suggestions,
        baskets.basket_rules_validate_job,
        buses.bus_area_flows_job,
        buses.bus_cluster_site_coverage,
        keywords.unspaced_text_keywords,
        matching.keyword_match_top10,
        matching.match_legacy_cut,
        matching.match_one_record_job,
        stores.cells_apply_stream,
    ],
)
def test_empty_input_produces_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_empty_supply_table_yields_no_matches_and_zero_overlap(spark, empty_dir):
    write_input(empty_dir, "talent_demand", [{"id": "alone"}])
    assert matching.nearest_supplies(spark, empty_dir).isEmpty()
    assert collect_sorted_rows(matching.time_overlap_summary(spark, empty_dir)) == [
        ("alone", 0, 0, 0, 0.0)
    ]


def test_empty_sites_table_yields_no_labelled_positions(spark, empty_dir):
    write_input(empty_dir, "bus_positions", [{"lat": 151.1, "lon": 34.2}])
    assert buses.bus_nearest_site(spark, empty_dir).isEmpty()
