from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbflow.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from kerbflow.llm.reports import PACKING_TOKENIZER
from kerbflow.llm.tokens import resolve_tokenizer_path
from kerbflow.sources.storage import checkpoint
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    unpack_token_ids,
)

CAPACITY = 256


def brute_force_best_fit(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[tuple[int, int]]:
    bin_loads, placements = {}, []
    for length in lengths:
        candidates = [
            bin_id for bin_id in bin_loads if bin_loads[bin_id] + length <= capacity
        ]
        if not candidates and len(bin_loads) == max_open_bins and length < capacity:
            del bin_loads[max(bin_loads, key=bin_loads.get)]
        bin_id = max(candidates, key=bin_loads.get, default=len(dict(placements)))
        offset = bin_loads.pop(bin_id, 0)
        placements.append((bin_id, offset))
        if offset + length < capacity:
            bin_loads[bin_id] = offset + length
    return placements


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_placement_matches_brute_force_best_fit(lengths, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    assert [bins.place(length) for length in lengths] == brute_force_best_fit(
        lengths, 20, max_open_bins
    )


def test_fullest_bin_is_closed_first():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (6, 9, 7, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]
    with pytest.raises(ValueError, match="does not fit"):
        bins.place(11)


@pytest.fixture(scope="module")
def rows():
    boundary_rows = [(900 + delta, "a " * (CAPACITY + delta)) for delta in (-2, -1, 0)]
    return (
        [(doc_id, prose(doc_id, doc_id % 90)) for doc_id in range(400)]
        + boundary_rows
        + make_edge_case_rows()
    )


@pytest.fixture(scope="module")
def pieces(spark, rows):
    return checkpoint(
        tokenize_and_chunk(
            documents(spark, rows),
            resolve_tokenizer_path(PACKING_TOKENIZER),
            1,
            CAPACITY,
        )
    )


def test_splits_only_documents_longer_than_capacity(rows, pieces):
    expected = Counter(
        (
            doc_id,
            start // CAPACITY,
            start,
            min(len(ids) - start, CAPACITY),
            *ids[start : start + CAPACITY],
        )
        for doc_id, text in rows
        for ids in [
            reference_token_ids(resolve_tokenizer_path(PACKING_TOKENIZER), text, 1)
        ]
        for start in range(0, len(ids), CAPACITY)
    )
    assert (
        Counter((*row[:4], *unpack_token_ids(row.ids)) for row in pieces.collect())
        == expected
    )


def test_packs_each_chunk_once_without_gaps_at_high_utilization(pieces):
    sequences = assemble_sequences(pack_chunks(pieces, CAPACITY, streams=3)).collect()
    actual = Counter()
    for _, ids, segments in sequences:
        ends = [segment.offset + segment.length for segment in segments]
        assert [0, *ends] == [*(segment.offset for segment in segments), len(ids) // 4]
        assert len(ids) <= 4 * CAPACITY
        actual.update(
            (doc_id, chunk_index, ids[4 * offset : 4 * (offset + length)])
            for offset, length, doc_id, chunk_index in segments
        )
    assert actual == Counter(
        map(tuple, pieces.select("doc_id", "piece", "ids").collect())
    )
    assert sum(len(row.ids) for row in sequences) > 0.97 * 4 * CAPACITY * len(sequences)


def test_packing_is_idempotent_and_independent_of_partitioning(pieces):
    packed_df = pack_chunks(pieces, CAPACITY, streams=3)
    assert Counter(
        pack_chunks(packed_df.repartition(5), CAPACITY, streams=3).collect()
    ) == Counter(packed_df.collect())
