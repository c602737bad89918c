"""Test geo enrichment and keyword extraction for demand and supply records."""

import json
import random
from collections import Counter, defaultdict

from affinity.jobs import talent
from affinity.operators import segmentation
from affinity.plans import keywords, keywords_sql
from affinity.runtime import create_small_dataframe
from tests.support import (
    parametrize_with_sql,
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
)

RECORDS_SCHEMA = "side string, id string, title string, content string"
WORD_LIST_SCHEMA = "word string, word_class string"


@parametrize_with_sql(
    {
        keywords.talent_geo_enrich: keywords_sql.LOCATED_RECORDS,
        keywords.talent_keywords_parse: keywords_sql.DECLARED_KEYWORDS,
        keywords.talent_keywords_extract: keywords_sql.EXTRACTED_KEYWORDS,
        keywords.keyword_supply_gap: keywords_sql.SUPPLY_GAP,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_invalid_entries_are_quarantined_with_record_key(workspace):
    talent.parse_keywords(workspace)
    quarantine_df = workspace.read("talent_keywords_quarantine")
    reasons = dict(collect_sorted_rows(quarantine_df.select("entry", "reason")))
    assert (
        quarantine_df.columns == ["side", "id", "entry", "reason"] and "" not in reasons
    )
    assert (reasons["plain"], reasons[":1"]) == (
        "weight is not a number",
        "keyword is empty",
    )


def test_declared_weights_override_extracted_weights_in_json_profiles(spark, data_dir):
    extracted_sql = keywords_sql.extract_keywords_sql(
        keywords_sql.RECORDS, "concat(title, ' ', content)"
    )
    expected = defaultdict(dict)
    for sql in (extracted_sql, keywords_sql.DECLARED_KEYWORDS):
        for side, id_, keyword, weight, *_ in fetch_sql_rows(data_dir, sql):
            expected[side, id_][keyword] = weight
    rows = collect_sorted_rows(keywords.talent_keywords_json(spark, data_dir))
    assert len(rows) == len(fetch_sql_rows(data_dir, keywords_sql.RECORDS))
    for side, id_, n_keywords, max_weight, profile_json in rows:
        profile = expected[side, id_]
        assert json.loads(profile_json, object_pairs_hook=sorted) == sorted(
            profile.items()
        )
        assert (n_keywords, max_weight) == (
            len(profile),
            max(profile.values(), default=None),
        )


def test_extracts_same_keywords_with_and_without_spaces(spark):
    rng = random.Random(5)
    words = [
        a + b
        for a in ("wel", "pain", "til", "焊", "电")
        for b in ("der", "ting", "接", "工")
    ]
    texts = [" ".join(rng.choices(words, k=8)) for _ in range(60)]
    long_text = " ".join(rng.choices(words[:-1], k=3000) + [words[-1]] * 900)
    rows = [
        ("demand", str(i), None, text) for i, text in enumerate([long_text, *texts])
    ]
    rows += [
        ("supply", id_, None, text.replace(" ", "")) for _, id_, _, text in rows[:5]
    ]
    dictionary_df = create_small_dataframe(
        spark, [(word, "noun") for word in words], WORD_LIST_SCHEMA
    )
    keywords_df = segmentation.extract_weighted_keywords(
        create_small_dataframe(spark, rows, RECORDS_SCHEMA), dictionary_df
    )
    keywords_df = keywords_df.filter("id < 5")
    spaced = collect_sorted_rows(keywords_df.filter("side = 'demand'").drop("side"))
    unspaced = collect_sorted_rows(keywords_df.filter("side = 'supply'").drop("side"))
    assert spaced == unspaced
    assert ("0", words[-1], 900) in [
        (id_, keyword, n) for id_, keyword, _, n, *_ in unspaced
    ]


def test_keyword_rank_uses_title_and_dictionary_word_class(spark):
    rows = [("demand", "1", "Roofer", "the 2024 x17 熟练焊工。")]
    rows += [("demand", str(i), None, "the") for i in range(2, 9)]
    entries = [
        ("熟练", "adjective"),
        ("焊工", "verb"),
        ("焊工", "TERM"),
        (" The", "function"),
    ]
    dictionary_df = create_small_dataframe(
        spark, [*entries, ("roofer", "unheard of"), (None, None)], WORD_LIST_SCHEMA
    )
    keywords_df = segmentation.extract_weighted_keywords(
        create_small_dataframe(spark, rows, RECORDS_SCHEMA), dictionary_df
    )
    assert collect_sorted_rows(
        keywords_df.filter("id = 1").select("keyword_rank", "keyword", "word_class")
    ) == [
        (1, "roofer", "other"),
        (2, "焊工", "term"),
        (3, "熟练", "adjective"),
        (4, "x17", "code"),
        (5, "2024", "number"),
        (6, "the", "function"),
    ]


def test_extracted_keywords_occur_in_source_text(spark, data_dir):
    sql = f"SELECT side, id, lower(concat(title, ' ', content)) FROM ({keywords_sql.RECORDS})"
    texts = {(side, id_): text for side, id_, text in fetch_sql_rows(data_dir, sql)}
    rows = keywords.unspaced_text_keywords(spark, data_dir).collect()
    keys_with_words = {
        key for key, text in texts.items() if any(map(str.isalnum, text))
    }
    assert {(row.side, row.id) for row in rows} == keys_with_words
    assert all(
        texts[row.side, row.id].count(row.keyword) >= row.frequency for row in rows
    )


def test_segmentation_is_consistent_across_text_lengths_and_duplicates(spark):
    compound = "highpressure" * 4
    words = ["招聘", "熟练", "焊工", "电工", "weld", "or", "high", "pressure", compound]
    segmented_texts = [
        "招聘 熟练 的 焊工",
        "招聘 熟练 的 焊工 " * 3,
        *["招聘 熟练 电工"] * 3,
        f"{compound} weld",
        "xxxxxxxxxx weld yyyyyyyyyy",
        "xxxxxxxxxx weld",
        "blorft",
    ]
    rows = [
        ("demand", str(i), None, text.replace(" ", ""))
        for i, text in enumerate(segmented_texts)
    ]
    dictionary_df = create_small_dataframe(
        spark, [(word, "noun") for word in words], WORD_LIST_SCHEMA
    )
    keywords_df = segmentation.extract_weighted_keywords(
        create_small_dataframe(spark, rows, RECORDS_SCHEMA), dictionary_df
    )
    expected = [
        (str(i), *entry)
        for i, text in enumerate(segmented_texts)
        for entry in Counter(text.split()).items()
    ]
    assert collect_sorted_rows(
        keywords_df.select("id", "keyword", "frequency")
    ) == sorted(expected)
