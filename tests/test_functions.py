"""Tests for column expressions against hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from affinity.functions import keywords, parsing, scoring, splits, text
from affinity.functions.scoring import MICROS_PER_HOUR
from affinity.runtime import create_small_dataframe

PROFILE_SCHEMA = f"struct<keywords: {keywords.PROFILE_TYPE}, starts: long, ends: long, lat: double, lng: double>"


def apply(spark, func, values) -> list:
    df = create_small_dataframe(spark, [[value] for value in values], "value string")
    return [result for (result,) in df.select(func(F.col("value"))).collect()]


def profile(hours=(0, 0), place=(1.0, 1.0), **weights) -> dict:
    return {
        "keywords": [
            {"keyword": word, "weight": weight} for word, weight in weights.items()
        ],
        "starts": int(hours[0] * MICROS_PER_HOUR),
        "ends": int(hours[1] * MICROS_PER_HOUR),
        "lat": place[0],
        "lng": place[1],
    }


def score_pairs(spark, score_func, pairs) -> list[float]:
    df = create_small_dataframe(
        spark, pairs, f"subject {PROFILE_SCHEMA}, candidate {PROFILE_SCHEMA}"
    )
    return [
        score for (score,) in df.select(score_func(df.subject, df.candidate)).collect()
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            parsing.decimal_value,
            {" -1.50 ": -1.5, "007": 7, "4.": None, "1e3": None, "4\n": None},
        ),
        (
            parsing.int_value,
            {"-5": -5, " 5": None, "2147483648": None, "5.0": None, None: None},
        ),
        (
            parsing.id_value,
            {"0000000000007": 7, "2147483647": 2**31 - 1, "-1": None, "٣": None},
        ),
        (parsing.single_line, {"a\r\nb": "a  b"}),
        (text.tokens, {" A\tÉ\x0bb,c\xa0d ": ["a", "é", "b,c\xa0d"], "": [], None: []}),
    ],
)
def test_text_parsing_is_strict(spark, function, expected):
    assert apply(spark, function, expected) == list(expected.values())


def test_datetime_validation_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    timestamps = ["2024-03-10 02:30:00", "2023-02-29 00:00:00", "2024-05-06 8:00:00"]
    assert apply(spark, parsing.is_date_time, timestamps) == [True, False, False]


def test_counts_term_frequencies_per_row(spark):
    actual = apply(
        spark, lambda col: text.count_terms(text.tokens(col)), ["b a B c b", "a", None]
    )
    assert actual == [[("a", 1), ("b", 3), ("c", 1)], [("a", 1)], []]


def test_keyword_deduplication_keeps_last_valid_entry(spark):
    actual = apply(
        spark, keywords.declared_keywords, ["b:1,a: 2 :9,b:-3,b:x,:4, a:0", None]
    )
    assert actual == [[(" a", 0), ("a", 2), ("b", -3)], []]


def test_time_overlap_scores_interval_pairs(spark):
    expected = {
        ((0, 10), (2, 8)): 1,
        ((0, 10), (0, 10)): 1,
        ((0, 0), (0, 0)): 1,
        ((0, 10), (12, 3)): 1,
        ((0, 10), (5.5, 15.5)): 0.4,
        ((5, 15), (0, 7.9)): 0.2,
        ((2, 8), (0, 10)): 0,
        ((0, 10), (0, 11)): 0,
        ((5, 15), (0, 5)): 0,
    }
    pairs = [tuple(map(profile, intervals)) for intervals in expected]
    assert score_pairs(spark, scoring.time_overlap, pairs) == pytest.approx(
        list(expected.values())
    )


def test_proximity_treats_zero_coordinate_as_missing_only_for_candidate(spark):
    locations = [((1, 1), (1, 1)), ((1, 1), (0, 1)), ((0, 0), (1, 2))]
    pairs = [
        (profile(place=subject), profile(place=candidate))
        for subject, candidate in locations
    ]
    assert score_pairs(spark, scoring.proximity, pairs) == pytest.approx([1, 0, 1 / 6])


def test_similarity_normalizes_over_shared_keywords_only(spark):
    pairs = [
        (profile(a=3, b=4, c=9), profile(b=4, a=3, d=1)),
        (profile(a=1), profile(b=1)),
        (profile(a=0), profile(a=0)),
        (profile(a=2), profile(a=-6)),
    ]

    def sum_form_similarity(subject, candidate):
        return scoring.keyword_similarity(subject, candidate, scoring.sum_form)

    assert score_pairs(spark, scoring.keyword_similarity, pairs) == pytest.approx(
        [1, 0, 0, -1]
    )
    assert score_pairs(spark, sum_form_similarity, pairs) == pytest.approx(
        [2.5, 0, 0, -1.5]
    )
    assert score_pairs(spark, scoring.match_score, pairs) == pytest.approx(
        [1, 0.5, 0.5, 0]
    )


def test_random_split_depends_only_on_key_and_seed(spark):
    def get_train_keys(df, seed) -> set[int]:
        is_train = splits.random_split(F.col("id"), 0.7, seed) == splits.TRAIN
        return {row.id for row in df.filter(is_train).collect()}

    keys_df = spark.range(4000)
    train_keys = get_train_keys(keys_df, 1)
    assert len(train_keys) == pytest.approx(2800, abs=120)
    assert (
        train_keys
        == get_train_keys(keys_df.repartition(3), 1)
        != get_train_keys(keys_df, 2)
    )
