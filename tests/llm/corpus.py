"""Builders for small test corpora. All text, including junk and abusive content, is synthetic."""

import random
from functools import cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbflow.sources.storage import create_dataframe

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row identity kept range content words label score shard slot rank spans text_hash _salt a.b".split()


def words(
    seed, count: int, syllables: str = "ba de fi go lu ma ne pi ro su ta ve"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(seed, count: int = 60, **options) -> str:
    return " ".join(words(seed, count, **options))


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Build a DataFrame with extra columns whose conflicting names operators must tolerate and ignore."""
    return create_dataframe(spark, list(rows), schema).select(
        "*", *(F.lit("x").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows with null, empty and blank texts, a very long text and word, null ids, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\n",
        "é",
        "日本語 \U0001f68f\x00",
        prose("long", 60_000),
        "w" * 50_000,
    ]
    duplicate_row = (first_id - 1, prose("repeated"))
    same_id_rows = [(first_id - 2, prose("one")), (first_id - 2, prose("other"))]
    return [
        *enumerate(texts, first_id),
        (None, prose("nameless")),
        (None, None),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
    ]


def reference_token_ids(path: str, text: str | None, eos_id: int) -> list[int]:
    """Encode the whole text in a single tokenizer call and append the EOS token id."""
    return [*_tokenizer(path).encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer
