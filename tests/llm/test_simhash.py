import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from hearthledger.llm.jobs import near_duplicate_documents
from hearthledger.llm.simhash import (
    build_cell_masks,
    find_connecting_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    generate_text,
    reference_connected_components,
    table,
    sort_rows,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def find_pairs_within_hamming_radius(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_match_reference_simhash():
    texts = [
        "",
        " \t\n",
        "One",
        "Two  WORDS",
        "É\xa0é a\x1cb\x0bc\x0cd",
        "a b c a b c a",
        "a b c d",
    ]
    for text in [*texts, generate_text(Random(1), 200_000)]:
        assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("fingerprints", [0, 10**4, 10**6, 10**9, 10**11, 10**15])
def test_pairs_within_radius_collide_under_at_least_one_mask(fingerprints):
    masks = build_cell_masks(fingerprints, 3, 16_384)
    assert len(masks) <= 35 and max(masks) < 2**63
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(
    ("radius", "tile_size", "cell_size"),
    [(3, 2048, 16_384), (3, 8, 40), (5, 16, 10), (24, 64, 10)],
)
def test_tiled_search_components_match_brute_force(spark, radius, tile_size, cell_size):
    rng, values = Random(2), [0, 2**64 - 1]
    while len(values) < 600:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5, 6, 30]))
        )
        values.append(
            rng.choice([values[-1], values[2 % len(values)], rng.choice(values)])
            ^ flip_mask
        )
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    nodes_df = table(spark, list(zip(fingerprints)), "node bigint")
    edges = find_connecting_edges(nodes_df, radius, tile_size, cell_size).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_hamming_radius(fingerprints, radius)
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = Random(3)
    long_text = generate_text(rng, 20_000)
    short_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    duplicates = [
        (5, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (8, short_text),
        (8, short_text),
        (8, "another text under that id"),
    ]
    return [
        (3, None),
        (2, ""),
        (7, " \n"),
        *duplicates,
        (None, null_id_text),
        (None, null_id_text),
    ]


def test_groups_edge_case_rows(spark, odd_rows):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            table(spark, odd_rows), "node", "member", "fingerprint"
        )
    )
    expected = [
        (3, 2),
        (2, 2),
        (7, 2),
        (5, 4),
        (4, 4),
        (None, 4),
        *[(8, 8)] * 3,
        *[(None, None)] * 2,
    ]
    assert sort_rows(groups_df.select("doc_id", "component_id")) == sort_rows(expected)
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()


def test_keeps_exactly_one_row_per_group(spark, odd_rows):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, odd_rows), "leader", "row")
    )
    assert sort_rows(deduplicated_df) == sort_rows(
        (*odd_rows[i], "own leader", "own row") for i in (1, 4, 6, 8, 9)
    )


def test_texts_are_shuffled_once(spark, sample_dir, session_options):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        drop_near_duplicates(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1


def test_job_matches_brute_force(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    components = reference_connected_components(
        fingerprints, find_pairs_within_hamming_radius(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sort_rows(near_duplicate_documents(spark, sample_dir)) == sort_rows(expected)
