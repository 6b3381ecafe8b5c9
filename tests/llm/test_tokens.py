"""Tests for token encoding, grammar compression and the token store."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from kerbflow.llm import tokens
from kerbflow.llm.grammar import Grammar
from kerbflow.llm.reports import PACKING_TOKENIZER, STORE_TOKENIZER
from kerbflow.llm.token_store import TokenStore
from kerbflow.llm.tokens import encode, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    unpack_token_ids,
)
from tests.sessions import AQE_DISABLED_CONF, create_session

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x00\x1f\x85\xa0 　.,'qQsΣé́İ7日—",
    "  ",
    "q.",
    "'re",
    "<|endoftext|>",
    "the",
    "\U0001f68f",
]


def encode_to_lists(texts: list[str], tokenizer_path: str) -> list[list[int]]:
    ids = encode(pa.array(["sliced off", *texts])[1:], tokenizer_path, 2)
    return [row.tolist() for row in np.split(ids.values, ids.bounds[1:-1])]


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    path = resolve_tokenizer_path(name)
    assert encode_to_lists(texts, path) == [
        reference_token_ids(path, text, 2) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    path = resolve_tokenizer_path(STORE_TOKENIZER)
    for text in map(prose, range(8)):
        assert encode_to_lists([text], path) == [reference_token_ids(path, text, 2)]


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORE_TOKENIZER))
    path = f"{tmp_path}/prefixing.json"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    assert encode_to_lists(["one, two. Iraq."], path) == [
        reference_token_ids(path, "one, two. Iraq.", 2)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=4), st.integers(1, 300)),
        max_size=8,
    ),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(phrases, data):
    ids = np.array(
        [
            70_000,
            *(token_id for phrase, repeats in phrases for token_id in phrase * repeats),
        ],
        np.uint32,
    )
    grammar = Grammar.from_bytes(Grammar.of(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_compress_repeated_passages():
    passage = np.random.default_rng(1).integers(0, 50_000, 500)
    grammar = Grammar.of(np.tile(passage, 200))
    assert len(grammar.sequence) < 20 and grammar.lengths.max() >= len(passage)
    assert grammar.lengths[grammar.sequence].sum() == 100_000


def test_large_alphabet_uses_four_byte_symbols():
    ids = np.append(np.arange(70_000), np.tile([5, 69_999, 7], 9000))
    grammar = Grammar.from_bytes(Grammar.of(ids).to_bytes())
    assert grammar.sequence.itemsize == 4 and len(grammar.rules)
    for start, stop in ((0, len(ids)), (255, 257), (69_990, 70_020)):
        assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_from_bytes_rejects_invalid_format():
    with pytest.raises(ValueError, match="not a token grammar"):
        Grammar.from_bytes(bytes(64))


@pytest.fixture(scope="module")
def rows():
    rows = [
        (doc_id * 7 - 300, prose(doc_id, doc_id)) for doc_id in range(150)
    ] + make_edge_case_rows()
    return random.Random(1).sample(rows, len(rows))


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    docs_df = documents(create_session(spark, AQE_DISABLED_CONF), rows)
    path = str(tmp_path_factory.mktemp("store"))
    return TokenStore.write(
        docs_df,
        path,
        resolve_tokenizer_path(STORE_TOKENIZER),
        end_id=2,
        shard_tokens=2000,
    )


def test_store_returns_all_rows_in_doc_id_order_with_contiguous_offsets(store, rows):
    assert store.shards().count() > store.shards().select("part").distinct().count() > 1
    stored_rows = store.documents().orderBy("start").collect()
    expected = Counter(
        (doc_id, *reference_token_ids(resolve_tokenizer_path(STORE_TOKENIZER), text, 2))
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in stored_rows)
        == expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [len(row.ids) // 4 for row in stored_rows[:-1]]
    ).tolist()


def test_store_supports_random_access_by_doc_id_and_token_span(store):
    stored_rows = store.documents().orderBy("start").collect()
    assert sorted(store.find([50, 400, 1]).collect()) == [
        row for row in stored_rows if row.doc_id in (50, 400, 1)
    ]
    assert store.find([]).count() == 0
    span_rows = store.span(1001, 9000).orderBy("start").collect()
    assert len(span_rows) > 1 and span_rows[0].start == 1001
    assert (
        b"".join(row.ids for row in span_rows)
        == b"".join(row.ids for row in stored_rows)[4 * 1001 : 4 * 9000]
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(STORE_TOKENIZER),
        2,
    )
    assert TokenStore.write(*write_args).documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(*write_args)
