import random
import re

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.components import connected_components
from millrace.llm.jobs import near_duplicate_groups, read_table
from millrace.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

TEXT_SCHEMA = "doc_id long, text string"


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        first, second = (components.setdefault(node, {node}) for node in edge)
        if first is not second:
            first |= second
            components.update(dict.fromkeys(second, first))
    return {
        frozenset(component) for component in components.values() if len(component) > 1
    }


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= 3
    ]


@given(st.text("aAbÄä \t\n\x0b\x1c\xa0😀"))
def test_fingerprint_matches_reference(text):
    assert SimHash()._fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@given(st.sets(st.integers(0, 63), max_size=3), st.sampled_from([1, 10**9, 10**13]))
def test_some_grid_mask_excludes_any_three_bits_at_every_scale(bits, num_points):
    flipped = sum(1 << bit for bit in bits)
    assert any(not mask & flipped for mask in SimHash()._grids(num_points))


@pytest.mark.parametrize(
    "method", [SimHash(), SimHash(block_points=8), SimHash(segment_bits=8)]
)
def test_links_produce_same_components_as_brute_force(no_broadcast, method):
    rng, fingerprints = random.Random(0), set()
    for cluster_size, num_variable_bits in [(400, 14), *[(8, 64)] * 40]:
        fingerprint, bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        for _ in range(cluster_size):
            fingerprint ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
            fingerprints.add(fingerprint - 2**63)
    fingerprints_df = table(
        no_broadcast,
        [(fingerprint,) for fingerprint in fingerprints],
        "fingerprint long",
    )
    assert reference_connected_components(
        method.links(fingerprints_df).collect()
    ) == reference_connected_components(find_near_duplicate_pairs(fingerprints))


def test_connected_components_of_path_star_and_cycle_graphs(no_broadcast):
    edges = [(node, node + 1) for node in range(600)] + [
        (-1, -node) for node in range(1, 900)
    ]
    edges += [(1000, 1001), (1001, 1002), (1002, 1000), (1000, 1001), (2000, 2000)]
    forest = connected_components(
        table(no_broadcast, edges, "a long, b long")
    ).collect()
    assert reference_connected_components(forest) == reference_connected_components(
        edges
    )
    assert len({row.root for row in forest}) == 3 and len(dict(forest)) == len(forest)


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    short_text = generate_text(2, 50)
    rows = [
        (9, None),
        (8, " \n"),
        (7, long_text),
        (6, long_text.upper() + " more"),
        (None, long_text),
    ]
    rows += [(5, short_text), (5, short_text), (4, "one"), (None, "nameless")]
    docs = with_conflicting_columns(table(spark, rows, TEXT_SCHEMA))
    components = near_duplicate_components(docs).select("doc_id", "component_id")
    expected = [
        (9, 8),
        (8, 8),
        (7, 6),
        (6, 6),
        (None, 6),
        (5, 5),
        (5, 5),
        (4, 4),
        (None, None),
    ]
    assert_rows(components, expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [rows[i] for i in (1, 3, 5, 7, 8)]
    )


def test_empty_input(spark):
    assert_rows(near_duplicate_components(table(spark, [], TEXT_SCHEMA)), [])


def test_job_matches_all_pairs_comparison(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = {
        doc_id: min(component)
        for component in reference_connected_components(edges)
        for doc_id in component
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows(near_duplicate_groups(spark, sample_dir), expected)
