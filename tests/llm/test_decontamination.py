import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.arrays import folding_table
from millrace.llm.cgk import EditIndex, find_closest_match
from millrace.llm.decontamination import (
    EditSearchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from millrace.llm.jobs import benchmark_contamination, read_table
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import generate_text, table, with_conflicting_columns

TEXTS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def reference_substring_edit_distance(item, text):
    """Return the minimum edit distance from ``item`` to any substring of ``text``, by full DP."""
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = generate_text(rng.random(), 1)
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return " ".join(words)


@given(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.lists(st.integers(0, 3)))
def test_closest_match_agrees_with_reference_edit_distance(item, window):
    max_edits = len(item) // 2
    match = find_closest_match(np.array(item), np.array(window), max_edits)
    if reference_substring_edit_distance(item, window) > max_edits:
        assert match is None
    else:
        edits, start, stop = match
        assert (
            edits
            == reference_substring_edit_distance(item, window)
            == reference_substring_edit_distance(item, window[start:stop])
        )


def test_meets_target_recall_at_max_edit_rate():
    rng = random.Random(1)
    items = [generate_text(seed, rng.randint(12, 120)) for seed in range(100)]
    index = EditIndex(items, folding_table("LMN"), edit_rate=0.2, recall=0.95, seed=0)
    edited_items = [
        apply_random_edits(item, len(item.split()) // 5, rng) for item in items * 6
    ]
    texts = [
        f"{generate_text(edited, 30, 'de')} {edited} {generate_text(edited, 30, 'fr')}"
        for edited in edited_items
    ]
    matches = list(index.search(texts))
    assert len({match.text for match in matches}) >= 0.95 * len(texts)
    for match in matches[::7]:
        item, text = items[match.item].split(), texts[match.text]
        assert match.edits == reference_substring_edit_distance(item, text.split())
        assert match.edits == reference_substring_edit_distance(
            item, text[match.start : match.end].split()
        )


def test_finds_exact_matches_of_any_length_and_rejects_dissimilar_texts():
    items = [
        generate_text(length, length) + f" x{length}"
        for length in [*range(30), 200, 3000]
    ]
    index = EditIndex(items, folding_table("LMN"), edit_rate=0.2, recall=0.9, seed=3)
    matches = [(match.text, match.item, match.edits) for match in index.search(items)]
    assert matches == [(i, i, 0) for i in range(len(items))]
    dissimilar_texts = [" ".join(item.split()[::2]) for item in items[5:]]
    assert not list(index.search(dissimilar_texts))


@pytest.mark.parametrize("shard_chars", [10**6, 100])
def test_edge_case_rows(spark, shard_chars):
    item = generate_text(1, 30)
    cjk_item = "一二三四五六七八九十"
    padding = generate_text(2, 300_000, "de") + " "
    reformatted_item = item.upper().replace(" ", ",\n")
    benchmark = table(
        spark, [(1, item), (1, item), (None, cjk_item), (3, None), (4, "?!")], ITEMS
    )
    rows = [
        (1, None, []),
        (2, "", []),
        (3, generate_text(3, 200), []),
        (None, f"😀 {reformatted_item}.", [(1, 2, 2 + len(reformatted_item), 0)]),
        (5, padding + item, [(1, len(padding), len(padding + item), 0)]),
        *[(6, "甲一二三四五六七八九十乙", [(None, 1, 11, 0)])] * 2,
    ]
    docs = with_conflicting_columns(table(spark, [row[:2] for row in rows], TEXTS))
    config = EditSearchConfig(shard_chars=shard_chars)
    matches_df = find_benchmark_items(docs, benchmark, config)
    assert_rows(matches_df, [(doc_id, matches) for doc_id, _, matches in rows])
    assert "Exchange" not in get_physical_plan(matches_df)
    assert_rows(
        drop_contaminated(docs, benchmark, config), docs.filter("doc_id <= 3").collect()
    )


def test_empty_inputs(spark):
    docs = table(spark, [(1, "a b c")], TEXTS)
    benchmark = table(spark, [(1, "a b c")], ITEMS)
    assert_rows(find_benchmark_items(docs, benchmark.limit(0)), [(1, [])])
    assert_rows(drop_contaminated(docs.limit(0), benchmark), [])


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalised_texts(table_name):
        rows = read_table(spark, sample_dir, table_name).collect()
        return {
            row[0]: f" {' '.join(re.findall(r'[^\W_]+', row.text.lower()))} "
            for row in rows
        }

    items = read_normalised_texts("benchmark").values()
    texts = read_normalised_texts("documents")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    flags = benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated")
    assert_rows(flags, expected.items())
