import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kerbflow.llm import near_dedup
from kerbflow.llm.crowds import find_links_in_large_buckets, assign_candidate_groups
from kerbflow.llm.graph import connected_components
from kerbflow.llm.hyperminhash import estimate_jaccard, may_meet_threshold, sketch
from kerbflow.llm.near_dedup import NearDuplicates
from kerbflow.llm.shingles import Similarity
from kerbflow.sources.storage import create_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, prose, words
from tests.sessions import LARGE_SCALE_CONF, create_session


def shingles(text: str | None) -> set[str]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {""}


def find_similar_pairs(rows) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]


def find_component_roots(edges) -> dict[int, int]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def replace_words(base_words: list[str], seed: int, num_edits: int) -> str:
    positions = random.Random(seed).sample(range(len(base_words)), num_edits)
    return " ".join(
        f"edit{seed}" if pos in positions else word
        for pos, word in enumerate(base_words)
    )


@pytest.fixture(scope="module")
def rows():
    """Provide near-threshold variants, a transitive chain, a shared passage, threshold pairs, duplicates and short texts."""
    chain_words = words("track", 400)
    unique_words = [f"w{i}" for i in range(105)]
    texts = [
        replace_words(words("cloud", 110), seed, 2 + seed % 3) for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{prose('passage', 70)} {prose(seed, 6 + seed)}" for seed in range(60)]
    texts += [
        " ".join(unique_words[:79]),
        " ".join(unique_words[:104]),
        " ".join(unique_words[::-1]),
        " ".join(unique_words[::-1][:79]),
    ]
    texts += [prose("copied")] * 40
    texts += [
        "Two Words",
        "two\twords",
        "two words more",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    ]
    return (
        list(zip(random.Random(1).sample(range(-100, 900), len(texts)), texts))
        + make_edge_case_rows()
    )


@pytest.fixture(scope="module")
def expected(rows):
    roots = find_component_roots(find_similar_pairs(rows))
    groups = (
        (doc_id, len(shingles(text)), roots.get(doc_id, doc_id))
        for doc_id, text in rows
    )
    return Counter(
        (doc_id, num_shingles, root, doc_id == root)
        for doc_id, num_shingles, root in groups
    )


def collect_near_duplicates(detector: NearDuplicates, spark, rows) -> Counter:
    return Counter(
        map(tuple, detector.find(documents(spark, rows)).drop("text_hash").collect())
    )


def test_duplicate_groups_match_all_pairs_comparison(spark, rows, expected):
    assert collect_near_duplicates(NearDuplicates(), spark, rows) == expected


def test_large_buckets_and_salted_joins_miss_no_duplicates(spark, rows, expected):
    assert (
        collect_near_duplicates(
            NearDuplicates(bucket_bytes=20_000),
            create_session(spark, LARGE_SCALE_CONF),
            rows,
        )
        == expected
    )


def test_disabling_pivots_does_not_change_results(spark, rows, expected, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "_pivot_pairs",
        lambda *_: create_dataframe(spark, [], "one BIGINT, other BIGINT"),
    )
    assert collect_near_duplicates(NearDuplicates(), spark, rows) == expected


def make_component_df(spark, rows, component_expr: str = "doc_id"):
    columns = (
        f"{component_expr} AS component_id",
        "length(text) AS load",
        "binary(text) AS text",
    )
    return documents(spark, rows).selectExpr("doc_id", *columns)


def test_large_bucket_split_into_blocks_yields_exact_components(spark, rows):
    regular_rows = rows[: -len(make_edge_case_rows())]
    duplicate_ids = [doc_id for doc_id, text in regular_rows if text == prose("copied")]
    bucket_df = make_component_df(
        spark,
        regular_rows,
        f"if(doc_id IN {tuple(duplicate_ids)}, {min(duplicate_ids)}, doc_id)",
    )
    edges = find_links_in_large_buckets(
        bucket_df, Similarity(), block_load=8000
    ).collect()
    assert find_component_roots(
        [*edges, *zip(duplicate_ids, duplicate_ids[1:])]
    ) == find_component_roots(find_similar_pairs(regular_rows))


def test_documents_sharing_only_a_passage_are_not_candidates(spark):
    shared_passage_rows = [
        (seed, f"{prose('quoted', 80)} {prose(f'own {seed}', 20)}")
        for seed in range(50)
    ]
    assert (
        assign_candidate_groups(
            make_component_df(spark, shared_passage_rows), Similarity()
        ).count()
        == 0
    )


@pytest.mark.parametrize("links_per_task", [3, 1000])
def test_connected_components_of_long_chains_stars_and_random_graphs(
    spark, links_per_task
):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(300, 400)),
    ]
    edges += [(999, node) for node in range(900, 999)] + [(5000, 5000), (1, 2), (1, 2)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = connected_components(
        create_dataframe(spark, edges, "one BIGINT, other BIGINT"), links_per_task
    ).collect()
    assert sorted(roots) == sorted(
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    )


def make_sketch_pairs(num_shared: int, num_unique: int, num_pairs: int) -> tuple:
    rng = np.random.default_rng(num_shared)
    sizes = np.full(num_pairs, num_shared + num_unique)
    hashes = rng.integers(0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64)
    left, right = (
        np.array([sketch(np.sort(row)) for row in side])
        for side in (hashes[:, num_unique:], hashes[:, :-num_unique])
    )
    return left, sizes, right, sizes


@pytest.mark.parametrize("shared", [6, 60, 6000])
def test_sets_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(shared):
    pairs = make_sketch_pairs(shared, shared // 6, 300)
    assert estimate_jaccard(*pairs)[0].mean() == pytest.approx(0.75, abs=0.01)
    assert may_meet_threshold(*pairs, 0.75).all()
    assert (
        (pairs[0] == pairs[2])[:, :255].reshape(-1, 51, 5).all(axis=2).any(axis=1).all()
    )


def test_jaccard_correction_matches_collision_rate_of_disjoint_sets():
    left, sizes, right, _ = make_sketch_pairs(0, 2000, 3000)
    half_matching_sketch = np.append(left[0][:128], left[0][128:] ^ 1)
    estimate, _ = estimate_jaccard(
        left[0] & 0x7FFF, sizes[0], half_matching_sketch & 0x7FFF, sizes[0]
    )
    assert 1 - 2 * estimate == pytest.approx((left == right).mean(), rel=0.3)
    assert not may_meet_threshold(left, sizes, right, sizes, 0.75).any()


def test_register_encodes_leading_zero_count_and_mantissa_bits():
    min_hash = 3 << 56 | 0b0001_1010101011 << 42
    registers = sketch(np.array([min_hash, min_hash + 2**55, 9 << 56], np.uint64))
    assert (registers[3], registers[9]) == (3 << 10 | 0b1010101011, 31 << 10)
    assert set(np.delete(registers, [3, 9])) == {
        registers[3] | 0x8000,
        registers[9] | 0x8000,
    }
