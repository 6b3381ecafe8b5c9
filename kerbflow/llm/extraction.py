"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages with similar URL paths on one host usually share a template. Their lines are aligned by longest common
subsequence, and the shared lines are removed.

Diffing alone would keep boilerplate that varies between pages, such as adverts and comments, and would remove
a paragraph quoted by two articles. A line's markup-based classification therefore takes precedence if it has one.
"""

import os

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.alignment import lcs_positions
from kerbflow.llm.html_lines import Role, extract_lines
from kerbflow.llm.tasks import Columns, map_batches
from kerbflow.operators.joins import LookupTable
from kerbflow.operators.ranges import range_index, sample_range_boundaries
from kerbflow.sources.storage import checkpoint, write_table

# A neighbour sharing more than this fraction of a page's candidate content is treated as the same article.
DUPLICATE_THRESHOLD = 0.9

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_PARSED_SCHEMA = "page_id BIGINT, url STRING, texts ARRAY<STRING>, hashes BINARY, sizes ARRAY<INT>, article ARRAY<INT>"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_lines, n_shared_lines`` for each ``page_id, url, html`` input row.

    Retained lines are joined with single spaces, and null or empty HTML yields empty text. Each page is compared
    with whichever of its two neighbours in URL order shares the longer path prefix, preferring the earlier one on
    a tie and skipping duplicates. Pages with no host or no eligible neighbour are extracted using markup alone.
    Duplicate rows produce the same text.
    """
    input_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    parsed = write_table(
        map_batches(input_df, _parse_pages, _PARSED_SCHEMA).withColumns(
            _url_components()
        ),
        compression="zstd",
    )
    shared_lookup = LookupTable(
        _find_shared_lines(parsed.filter(F.col("host") != "")).filter(
            F.size("shared") > 0
        )
    )

    texts = F.col("texts")
    shared_positions = F.coalesce("shared", F.array())
    removed_positions = F.array_except(shared_positions, "article")
    retained_positions = F.array_except(
        F.transform(texts, lambda _, position: position), removed_positions
    )
    return shared_lookup.join_to(
        parsed.withColumn("page", _page_key()), ["page"], "left"
    ).select(
        "page_id",
        "url",
        F.array_join(
            F.transform(retained_positions, lambda position: texts[position]), " "
        ).alias("text"),
        F.size(texts).alias("n_lines"),
        F.size(shared_positions).alias("n_shared_lines"),
    )


def _parse_pages(batch: pa.RecordBatch) -> Columns:
    """Parse pages into lines. Boilerplate lines are hashed for alignment but get null text and zero size."""
    pages = [extract_lines(html or "") for html in batch["html"].to_pylist()]
    texts = [
        [None if role == Role.FURNITURE else text for text, role in page]
        for page in pages
    ]
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "texts": texts,
        "hashes": [
            b"".join(xxhash.xxh3_64_digest(line.text.encode()) for line in page)
            for page in pages
        ],
        "sizes": [[len(text or "") for text in page] for page in texts],
        "article": [
            [
                position
                for position, line in enumerate(page)
                if line.role == Role.ARTICLE
            ]
            for page in pages
        ],
    }


def _url_components() -> dict[str, Column]:
    return {
        "host": F.lower(F.regexp_extract("url", _URL_PATTERN, 1)),
        "path": F.regexp_extract("url", _URL_PATTERN, 2),
    }


def _page_key() -> Column:
    """Build a key that is stable across repeated fetches of an unchanged page."""
    return F.concat(
        F.md5(F.concat("host", "path")), F.hex(F.xxhash64("hashes", "sizes"))
    )


def _find_shared_lines(parsed: DataFrame) -> DataFrame:
    """Return ``page, shared`` with the positions of the lines each distinct page shares with its neighbour."""
    distinct_pages = parsed.select(
        _page_key().alias("page"), "host", "path", "hashes", "sizes"
    ).distinct()

    def compare_with_neighbours(batch: pa.RecordBatch) -> Columns:
        rows = zip(
            *(batch[name].to_pylist() for name in ("own", "sizes", "before", "after"))
        )
        return {
            "page": batch["page"],
            "shared": [_shared_with_nearest(*row) for row in rows],
        }

    return map_batches(
        _with_adjacent_pages(checkpoint(distinct_pages)),
        compare_with_neighbours,
        "page STRING, shared ARRAY<INT>",
    )


def _with_adjacent_pages(pages: DataFrame) -> DataFrame:
    """Pair each page (``own``) with the previous (``before``) and next (``after``) page in URL order.

    Pages are range-partitioned evenly, regardless of host skew. Each range's first page is replicated to the
    previous range and its last page to the next, so lag and lead work across boundaries.
    """
    sort_key = F.concat_ws("\x00", "host", "path", "page")
    page_struct = F.struct(sort_key.alias("key"), "host", "path", "hashes").alias("own")
    range_id = F.col("range")
    with_ranges = pages.select(
        range_index(sort_key, sample_range_boundaries(pages, sort_key)).alias("range"),
        page_struct,
        "page",
        "sizes",
    )
    boundary_pages = with_ranges.groupBy(range_id).agg(
        F.min("own").alias("first"), F.max("own").alias("last")
    )
    replicated_pages = boundary_pages.select(
        F.stack(F.lit(2), range_id - 1, "first", range_id + 1, "last").alias(
            "range", "own"
        )
    )
    url_window = Window.partitionBy(range_id).orderBy("own.key")
    return (
        with_ranges.unionByName(replicated_pages, allowMissingColumns=True)
        .withColumns(
            {
                "before": F.lag("own").over(url_window),
                "after": F.lead("own").over(url_window),
            }
        )
        .filter(F.col("page").isNotNull())
    )


def _shared_with_nearest(
    page: dict, line_lengths: list[int], *neighbours: dict | None
) -> list[int]:
    def decode_hashes(record: dict) -> list[int]:
        return np.frombuffer(record["hashes"], np.int64).tolist()

    def path_distance(neighbour: dict) -> int:
        return -len(os.path.commonprefix([page["path"], neighbour["path"]]))

    for neighbour in sorted(
        (other for other in neighbours if other and other["host"] == page["host"]),
        key=path_distance,
    ):
        shared_positions = lcs_positions(decode_hashes(page), decode_hashes(neighbour))
        if sum(
            line_lengths[position] for position in shared_positions
        ) <= DUPLICATE_THRESHOLD * sum(line_lengths):
            return shared_positions
    return []
