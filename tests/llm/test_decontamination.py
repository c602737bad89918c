import pytest

from affinity.llm import decontamination, queries
from affinity.operators import joins
from affinity.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import fetch_sql_rows

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market with {1} and then buys {4} ripe apples there. "
    "How far has {2} walked after going the same {6} {5} back home?"
)
ITEM = QUESTION_TEMPLATE.format("Ann", "Raj", "Ann", 3, 12, "miles", 3)
SHORT_ITEM = "Name the longest river of Peru."


def collect_contamination_flags(spark, texts, items=(ITEM, SHORT_ITEM)) -> list:
    benchmark = create_small_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    return sorted(
        decontamination.flag_contaminated(documents(spark, texts), benchmark).collect()
    )


def test_benchmark_leaks_match_substring_search(spark, small_dir):
    items = [
        text.upper()
        for (text,) in fetch_sql_rows(small_dir, "SELECT text FROM benchmark")
    ]
    texts = fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    expected = {doc_id: any(map(text.upper().count, items)) for doc_id, text in texts}
    result = queries.benchmark_leaks(spark, small_dir).select("doc_id", "contaminated")
    assert dict(result.collect()) == expected and any(expected.values())


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES.default, 0])
def test_flags_copied_and_reparameterised_items(spark, configure, broadcast_bytes):
    configure(joins.BROADCAST_BYTES, broadcast_bytes)
    variant = QUESTION_TEMPLATE.format("Mei", "Olu", "Mei", "2.5", "seven", "km", "2.5")
    cases = {
        f"{generate_text(50, 1)} {ITEM} {generate_text(50, 2)}": (True, False),
        ITEM.upper(): (True, False),
        ITEM.lower().replace(" ", " | "): (True, False),
        " ".join(ITEM.split()[:14]): (True, False),
        f"Quiz: {SHORT_ITEM}": (True, False),
        variant: (True, True),
        f"{variant} {QUESTION_TEMPLATE.format('Bo', 'Cy', 'Bo', 1, 2, 'feet', 1)}": (
            True,
            True,
        ),
        QUESTION_TEMPLATE.format("Mei", "Olu", "Olu", 5, 7, "km", 5): (False, False),
        QUESTION_TEMPLATE.format("Mei", "Mei", "Mei", 5, 7, "km", 5): (False, False),
        QUESTION_TEMPLATE.format("Mei", "Olu", "Mei", 5, 7, "km", 6): (False, False),
        " ".join(ITEM.split()[:10]): (False, False),
        generate_text(500, 3): (False, False),
    }
    actual = [
        (row.contaminated, row.reparameterised)
        for row in collect_contamination_flags(spark, cases)
    ]
    assert actual == list(cases.values())


def test_multiword_name_or_number_matches_single_slot(spark):
    multiword_params = (
        "Mei Ling Tan",
        "Jean-Luc",
        "Mei Ling Tan",
        "twenty-five",
        "2 dozen",
        "km",
    )
    variant = QUESTION_TEMPLATE.format(*multiword_params, "twenty five")
    texts = [
        variant,
        f"Quiz: {variant}",
        f"If {variant}",
        QUESTION_TEMPLATE.format(*multiword_params, "twenty"),
    ]
    assert [row[1:] for row in collect_contamination_flags(spark, texts)] == [
        *[(True, 1, 1.0, True)] * 3,
        (False, 0, 0.0, False),
    ]
    texts = [ITEM, variant.lower(), variant.title(), " ".join(variant.split()[:11])]
    assert [
        row[3:] for row in collect_contamination_flags(spark, texts, [variant])
    ] == [
        (1.0, True),
        *[(1.0, False)] * 2,
        (13 / 37, False),
    ]


def test_flags_reparameterised_questions_with_many_quantities(spark):
    # Synthetic questions. Every window of the second consists mostly of parameter slots.
    race_template = (
        "{} runs {} {} in {} minutes and {} runs {} {} in {} minutes. Who is faster?"
    )
    sum_template = "Add {} kg, {} kg, {} kg and {} kg to {} kg, {} kg, {} kg."
    items = [
        race_template.format("Tom", 5, "km", 30, "Ann", 8, "km", 45),
        sum_template.format(1, 2, 3, 4, 5, 6, 1),
    ]
    variant = race_template.format("Raj", 6, "miles", 50, "Mei", 9, "miles", 70)
    contaminated = (True, 1, 1.0, True)
    clean = (False, 0, 0.0, False)
    cases = {
        variant: contaminated,
        f"{generate_text(40, 1)}. {variant} {generate_text(40, 2)}": contaminated,
        race_template.format("Raj", 6, "miles", 50, "Raj", 9, "miles", 70): clean,
        race_template.format("Raj", 6, "miles", 50, "Mei", 9, "feet", 70): clean,
        sum_template.format(11, 12, 13, 14, 15, 16, 11): contaminated,
        sum_template.format(11, 12, 13, 14, 15, 16, 17): clean,
        "11 kg, 12 kg, 13 kg and 14 kg to 15 kg, 16 kg, 11 kg": clean,
    }
    assert [
        row[1:] for row in collect_contamination_flags(spark, cases, items)
    ] == list(cases.values())


def test_numeric_only_items_require_exact_match(spark):
    numeric_item = " ".join(map(str, range(20)))
    texts = [numeric_item, " ".join(map(str, range(100, 120))), "yes it is"]
    assert [
        row.contaminated
        for row in collect_contamination_flags(spark, texts, [numeric_item, "yes"])
    ] == [1, 0, 0]


def test_shared_excerpt_is_deduplicated_before_joining_items(spark):
    docs = documents(
        spark,
        [f"{generate_text(n, n)} {ITEM}" for n in range(60)] + [generate_text(30, 0)],
    )
    items = create_small_dataframe(
        spark, [(n, f"{ITEM} {generate_text(5, n)}") for n in range(40)], ITEMS_SCHEMA
    )
    doc_excerpts, leaks = decontamination._find_leaking_excerpts(
        docs, items, decontamination.OverlapThresholds()
    )
    assert (doc_excerpts.count(), leaks.count()) == (60, 40)
    pairs = decontamination.find_leaks(docs, items).select("key.doc_id", "item_id")
    assert sorted(pairs.collect()) == [
        (doc_id, item_id) for doc_id in range(60) for item_id in range(40)
    ]


def test_handles_edge_case_rows(spark):
    contaminated_rows = [
        (20, f"{generate_text(70_000, 7)} {ITEM}", "a"),
        *[(None, ITEM, None)] * 2,
        (6, ITEM, "a"),
    ]
    docs = make_edge_case_documents(spark, *contaminated_rows)
    items = add_conflicting_columns(
        create_small_dataframe(
            spark, [*[(None, ITEM)] * 2, (1, None), (2, "")], ITEMS_SCHEMA
        )
    )
    rows = decontamination.flag_contaminated(docs, items).collect()
    assert sorted(row.n_items for row in rows) == [0] * len(EDGE_CASE_ROWS) + [1] * len(
        contaminated_rows
    )
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert sorted(clean_docs.collect(), key=repr) == sorted(
        make_edge_case_documents(spark).collect(), key=repr
    )


def test_handles_empty_tables(spark):
    assert collect_contamination_flags(spark, []) == []
    assert collect_contamination_flags(spark, [ITEM], items=[]) == [
        (0, False, 0, 0.0, False)
    ]
