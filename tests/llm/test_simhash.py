import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from affinity.llm import components, queries, simhash
from affinity.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_one_row_per_input,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import fetch_sql_rows


def compute_reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(values: dict, is_linked) -> dict:
    component_ids = {}
    for root in sorted(values):
        stack = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while stack:
            value = values[stack.pop()]
            neighbours = [
                key
                for key in values
                if key not in component_ids and is_linked(value, values[key])
            ]
            component_ids |= dict.fromkeys(neighbours, root)
            stack += neighbours
    return component_ids


def within_four_bits(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 4


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    texts = fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in texts}
    component_ids = find_connected_components(fingerprints, within_four_bits)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.near_duplicates(spark, small_dir).collect()) == expected


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**7, 10**10, 10**12])
)
def test_at_least_one_block_matches_after_up_to_four_bit_flips(flipped_bits, n_rows):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(mask & diff_mask == 0 for mask in simhash.build_block_masks(n_rows, 4))


def test_slicing_oversized_buckets_preserves_components(spark, configure):
    configure(simhash.ROWS_PER_SLICE, 16)
    configure(simhash.ROWS_PER_TASK, 2000)
    configure(components.LINKS_PER_TASK, 60)
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(63), 4)) - 2**63 for _ in range(300)
    }
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = dict(
        simhash.link_fingerprints(fingerprints_df, len(fingerprints), 4).collect()
    )
    expected = find_connected_components(
        {value: value for value in fingerprints}, within_four_bits
    )
    assert {value: actual.get(value, value) for value in fingerprints} == expected


def test_bucket_containing_all_rows_is_reblocked_instead_of_sliced(
    spark, configure, monkeypatch
):
    configure(simhash.ROWS_PER_SLICE, 16)
    rng = random.Random(1)
    shared_mask = simhash.build_block_masks(1, 4)[0]
    free_bits = [1 << bit for bit in range(63) if not shared_mask >> bit & 1]
    fingerprints = {rng.getrandbits(63) & ~shared_mask for _ in range(300)}
    fingerprints |= {
        value ^ sum(rng.sample(free_bits, n_flips))
        for value in fingerprints
        for n_flips in (4, 5)
    }
    row_counts = []
    original_in_cells = simhash._in_cells

    def spy_in_cells(df):
        row_counts.append(original_in_cells(df).count())
        return original_in_cells(df)

    monkeypatch.setattr(simhash, "_in_cells", spy_in_cells)
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = dict(
        simhash.link_fingerprints(fingerprints_df, len(fingerprints), 4).collect()
    )
    expected = find_connected_components(
        {value: value for value in fingerprints}, within_four_bits
    )
    assert {value: actual.get(value, value) for value in fingerprints} == expected
    assert row_counts == [4 * len(fingerprints)]


def test_merges_components_of_long_chain_and_star_graph(spark, configure):
    configure(components.LINKS_PER_TASK, 150)
    edges = [(n + 1, n) for n in range(300)] + [(1000, n) for n in range(500, 700)]
    members = create_small_dataframe(
        spark, edges + [(root, root) for _, root in edges], components.MEMBERS_SCHEMA
    )
    expected = [(n, 0) for n in range(301)] + [
        (n, 500) for n in [*range(500, 700), 1000]
    ]
    assert sorted(components.merge_components(members).collect()) == expected


def test_groups_edge_case_rows(spark):
    rows = simhash.near_duplicate_groups(make_edge_case_documents(spark)).collect()
    assert_one_row_per_input(rows)
    assert {row.fingerprint % 2**64 for row in rows} == {
        compute_reference_simhash(r[1]) for r in EDGE_CASE_ROWS
    }
    duplicate_pairs = {
        (row.doc_id, row.component_id) for row in rows if row.doc_id != row.component_id
    }
    assert duplicate_pairs == {(2, 1), (4, 3), (5, 3), (None, 3)}


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = make_edge_case_documents(
        spark,
        (10, generate_text(70_000, 6) + " and more", "c"),
        (2, generate_text(50, 9), "c"),
    )
    deduplicated_docs = simhash.drop_near_duplicates(docs)
    assert (
        deduplicated_docs.columns == docs.columns
        and deduplicated_docs.exceptAll(docs).count() == 0
    )
    ids = [row.doc_id for row in deduplicated_docs.orderBy("doc_id").collect()]
    assert ids == [None, None, -7, 1, 2, 3, 6, 6, 8, 9]


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicate_groups, simhash.drop_near_duplicates]
)
def test_handles_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0
