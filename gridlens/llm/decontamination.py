"""Benchmark decontamination: training text that repeats test items.

The benchmark's n-word windows go to the executors as a hash set, in blocks of
a fixed size: a larger benchmark takes one job for each block, and the hits are
stored in between. Within a text, every n-word window contains one of the
anchors that start at regular distances, so only anchors are looked up; where
one is known, the whole windows around it are compared exactly.

Defined results: a null text has no words; an item without words is never
found; an item shorter than the window is one window of its own length;
repeated items or rows count as given, and each item id once per document;
items without an id contaminate documents but aren't listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridlens.llm.columns import fresh_name, sha256_of
from gridlens.llm.passes import with_found_parts

WINDOW_WORDS = 13
#: Characters of benchmark text that one pass holds in memory.
BLOCK_CHARS = 20_000_000
#: A document is contaminated if at least one in this many of its words is hit.
WORDS_PER_HIT = 20
_ANCHOR_WORDS = 5

# A-Z in lower case; digits, letters and all bytes of non-ASCII characters stay; the rest parts words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def normalised_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: lower-case runs of letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


class WindowIndex:
    """The windows of some benchmark items, found in a text through anchors."""

    def __init__(self, items: list[tuple[object, bytes]], window: int = WINDOW_WORDS):
        self.windows: dict[bytes, set] = defaultdict(set)
        anchors: dict[int, set[bytes]] = defaultdict(set)
        for item, text in items:
            words = normalised_words(text)
            size = min(window, len(words))
            short = min(size, _ANCHOR_WORDS)
            for i in range(len(words) - size + 1 if words else 0):
                self.windows[b" ".join(words[i : i + size])].add(item)
                anchors[size].update(b" ".join(words[j : j + short]) for j in range(i, i + size - short + 1))
        self.anchors = sorted(anchors.items())

    def find(self, words: list[bytes]) -> tuple[set[int], set]:
        """Positions of the words inside known windows, and the ids of the windows' items."""
        hit: set[int] = set()
        items: set = set()
        for size, known in self.anchors:
            short = min(size, _ANCHOR_WORDS)
            step = size - short + 1
            for i in range(0, len(words) - short + 1, step):
                if b" ".join(words[i : i + short]) in known:
                    for j in range(max(0, i - step + 1), min(i, len(words) - size) + 1):
                        if found := self.windows.get(b" ".join(words[j : j + size])):
                            hit.update(range(j, j + size))
                            items |= found
        return hit, items


def _spans(positions: set[int]) -> list[dict]:
    spans: list[dict] = []
    for p in sorted(positions):
        if spans and spans[-1]["end"] == p:
            spans[-1]["end"] = p + 1
        else:
            spans.append({"start": p, "end": p + 1})
    return spans


_FOUND = "n_words bigint, spans array<struct<start:int,end:int>>, item_ids array<string>"
_FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def _scan(text: Column, items: list[tuple[object, bytes]], window: int) -> Column:
    """Hits of ``items`` in a text column."""
    index: list[WindowIndex] = []  # built once per task

    @arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        if not index:
            index.append(WindowIndex(items, window))
        out = []
        for text in texts.cast(pa.binary()):
            words = normalised_words(text.as_py() or b"")
            hit, ids = index[0].find(words)
            out.append({"n_words": len(words), "spans": _spans(hit), "item_ids": sorted(ids - {None})})
        return pa.array(out, _FOUND_ARROW)

    return scan(text)


def _joined(text: Column, parts: Column) -> Column:
    """The hits of several blocks in a text as those of one."""

    @arrow_udf(_FOUND)
    def joined(texts: pa.Array, parts: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.cast(pa.binary()), parts.to_pylist()):
            hit = {p for f in found or [] for s in f["spans"] for p in range(s["start"], s["end"])}
            ids = {i for f in found or [] for i in f["item_ids"]}
            out.append({"n_words": len(normalised_words(text.as_py() or b"")), "spans": _spans(hit), "item_ids": sorted(ids)})
        return pa.array(out, _FOUND_ARROW)

    return joined(text, parts)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of bounded size; only one block is in the driver's memory."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["id"], row["text"].encode()))
        size += len(row["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    into: str = "found",
) -> DataFrame:
    """``docs`` with a struct column ``into``: word count, spans of benchmark words, ids of the items.

    Spans count words from zero, the end exclusive.
    """
    text = F.col(text_col)
    blocks = _blocks(benchmark, item_id_col, item_text_col, block_chars)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return docs.withColumn(into, _scan(text, first, window))
    scans = (_scan(text, block, window) for block in chain([first, second], blocks))
    parts = fresh_name(docs, "parts_")
    found = with_found_parts(docs, text_col, scans, lambda f: F.size(f["spans"]) > 0, parts)
    return found.withColumn(into, _joined(text, F.col(parts))).drop(parts)


def _n_hit(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def _is_contaminated(found: Column) -> Column:
    return (_n_hit(found) > 0) & (WORDS_PER_HIT * _n_hit(found) >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those of which a twentieth or more repeats benchmark items."""
    found = fresh_name(docs, "found_")
    marked = find_benchmark_text(docs, benchmark, into=found, **options)
    return marked.where(~_is_contaminated(F.col(found))).drop(found)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    f = F.col("found")
    return found.select(
        "doc_id",
        f["n_words"].alias("n_words"),
        _n_hit(f).alias("n_hit"),
        F.size(f["item_ids"]).cast("bigint").alias("n_items"),
        sha256_of(F.array_join(f["item_ids"], ",")).alias("items_sha256"),
        _is_contaminated(f).alias("contaminated"),
    )
