"""Passages that several documents share, by a sparse suffix array.

Only suffixes at content-selected positions are kept: those whose next words
hash lowest among their neighbours' (minimisers). Equal text selects equal
positions, so every repeated passage of ``MIN_WORDS`` has a kept suffix with at
least half of it to come. Suffixes whose beginning occurs once in the corpus
are dropped. The rest are sorted, each is compared with its neighbours, and the
common part is extended to the right and to the left.

A match needs half of its words after the position, so the first half that
follows is sorted and compared as one hash.

The order ranks what follows a position, so where the end of a passage is
frequent by itself, other suffixes can lie between two holders of the whole.
Where neighbours agree on what follows but not on enough before it, the windows
of ``MIN_WORDS`` that end in the common part are therefore also looked up by
their hash.

The order is total and dealt over the cluster by range, so a passage that very
many documents share is spread over many tasks. Suffixes at the edges of a
range are compared in a second step.

Words are told apart by white space and compared without regard to the case of
ASCII letters. :func:`cut_repeated_passages` leaves one copy of each passage.

Defined results: a null or short text has no passages; repeated
rows are copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridlens.llm.columns import fresh_name
from gridlens.sources.workspace import output_path, shuffles_freed, write_table

MIN_WORDS = 50
_GRAM = 3  # words that decide which positions are kept


def _word_hashes(text: bytes | None) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, (text or b"").lower().split()), np.uint32)


def _kept_positions(words: np.ndarray, min_words: int) -> np.ndarray:
    """Positions whose gram is lowest in some run of positions; half a passage follows each."""
    head = min_words // 2
    span = min_words - head + 1  # positions of a shortest passage that leave a head behind them
    n = len(words) - head + 1
    if n < span:
        return np.empty(0, np.int64)
    w = words.astype(np.uint64)
    gram = sum(w[k : k + n] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) for k in range(_GRAM))
    gram ^= gram >> np.uint64(29)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    lowest = np.lib.stride_tricks.sliding_window_view(gram, span).argmin(axis=1)
    return np.unique(lowest + np.arange(len(lowest)))


def _heads(text: Column, min_words: int) -> Column:
    """(head, position) of the kept suffixes, the head being a hash of the words that follow."""
    size = min_words // 2

    @arrow_udf("array<struct<head:bigint,position:int>>")
    def heads(texts: pa.Array) -> pa.Array:
        found, positions, ends = [], [], [0]
        for text in texts.cast(pa.binary()):
            words = _word_hashes(text.as_py())
            at = _kept_positions(words, min_words)
            parts = words[at[:, None] + np.arange(size)]
            found += [xxhash.xxh3_64_intdigest(p) for p in parts]
            positions.append(at)
            ends.append(len(found))
        rows = pa.StructArray.from_arrays(
            [pa.array(np.array(found, np.uint64).view(np.int64)), pa.array(np.concatenate([np.empty(0), *positions]).astype(np.int32))],
            ["head", "position"],
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return heads(text)


_SUFFIX = [("position", pa.int32()), ("head", pa.int64()), ("after", pa.binary()), ("before", pa.binary())]


def _signed_hash(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(data), "big", signed=True)


def _suffixes(text: Column, positions: Column, min_words: int) -> Column:
    """For each position a hash of the words that follow, then words after those and words before, the latter backwards."""
    size = min_words // 2
    before = min_words - size

    @arrow_udf("array<struct<position:int,head:bigint,after:binary,before:binary>>")
    def suffixes(texts: pa.Array, positions: pa.Array) -> pa.Array:
        rows = []
        for text, at in zip(texts.cast(pa.binary()), positions.to_pylist()):
            words = _word_hashes(text.as_py()).astype(">u4")
            rows.append(
                [
                    {
                        "position": p,
                        "head": _signed_hash(words[p : p + size].tobytes()),
                        "after": words[p + size : p + min_words].tobytes(),
                        "before": words[max(0, p - before) : p][::-1].tobytes(),
                    }
                    for p in at
                ]
            )
        return pa.array(rows, pa.list_(pa.struct(_SUFFIX)))

    return suffixes(text, positions)


def _common_words(a: bytes, b: bytes) -> int:
    """Number of four-byte words at the start of both."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // 4
    return int((np.frombuffer(a[:n], ">u4") != np.frombuffer(b[:n], ">u4")).argmax())


_MATCH = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("twin_id", pa.int64()), ("window", pa.int64())]
    + [("edge", pa.struct([("doc_id", pa.int64()), *_SUFFIX]))]
)
_MATCH_DDL = "doc_id bigint, start int, end int, twin_id bigint, window bigint, edge struct<doc_id:bigint,position:int,head:bigint,after:binary,before:binary>"


def _windows(row: dict, fewest: int, min_words: int) -> Iterator[tuple]:
    """Windows of ``min_words`` around a suffix, with ``fewest`` words or more before its position."""
    before, rest = row["before"], min_words - min_words // 2
    head = row["head"].to_bytes(8, "big", signed=True)
    for n in range(fewest, len(before) // 4 + 1):
        start = row["position"] - n
        yield row["doc_id"], start, start + min_words, None, _signed_hash(before[: 4 * n] + head + row["after"][: 4 * (rest - n)]), None


def _compare_neighbours(min_words: int):
    """Arrow function over sorted suffixes: matches of neighbours, windows to look up, and the first and last suffix as edges.

    A suffix gives each window that a neighbour lacks, though it has the
    window's part after the position. Of the suffixes in a row that share a
    window, the first and the last thus give it, unless no other can have it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        fewest = min_words  # words before ``last`` in the shortest-reaching window that the suffix before it lacks
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if last is None:
                    first = row
                else:
                    right = min_words // 2 + _common_words(last["after"], row["after"]) if last["head"] == row["head"] else 0
                    left = _common_words(last["before"], row["before"])
                    if left + right >= min_words:
                        for x, twin in ((last, row), (row, last)):
                            out.append((x["doc_id"], x["position"] - left, x["position"] + right, twin["doc_id"], None, None))
                    lacking = max(left + 1, min_words - right)
                    out += _windows(last, min(fewest, lacking), min_words)
                    fewest = lacking
                last = row
            yield _matches(out)
        if last is not None:
            yield _matches(list(_windows(last, fewest, min_words)))
            # A range of one suffix has one edge: it is no copy of itself.
            yield _matches([(None, None, None, None, None, x) for x in ([first] if first is last else [first, last])])

    return compare


def _matches(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_MATCH)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, _MATCH)], schema=_MATCH)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of a document that occurs elsewhere too: its words from ``start`` to ``end``.

    ``twin_id`` is the smallest id among documents that it was compared with;
    a passage that repeats within one document has that document as its twin.
    """
    path = output_path(docs.sparkSession, "repeats", uuid.uuid4().hex)
    key = F.xxhash64(id_col, text_col).alias("key")
    heads = write_table(docs.select(key, F.explode(_heads(F.col(text_col), min_words)).alias("h")).select("key", "h.*"), f"{path}/heads")
    repeated = heads.groupBy("head").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    wanted = heads.join(repeated, "head", "left_semi").groupBy("key").agg(F.collect_set("position").alias("positions"))
    texts = docs.select(key, F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).join(wanted, "key")
    suffixes = texts.select("doc_id", F.explode(_suffixes(F.col("text"), F.col("positions"), min_words)).alias("s")).select("doc_id", "s.*")
    order = ["head", "after", "before", "doc_id", "position"]
    compare = _compare_neighbours(min_words)
    with shuffles_freed(docs.sparkSession):
        compared = write_table(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, _MATCH_DDL), f"{path}/matches")
    # Two suffixes for each range: few enough for one task.
    edges = compared.where("edge is not null").select("edge.*").coalesce(1).sortWithinPartitions(*order)
    found = compared.unionByName(edges.mapInArrow(compare, _MATCH_DDL)).where("edge is null").drop("edge")
    windows = found.where("window is not null").drop("twin_id")
    holder = F.struct("doc_id", "start")
    holders = windows.groupBy("window").agg(F.min(holder).alias("first"), F.max(holder).alias("last")).where("first != last")
    twin = F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("last.doc_id")).otherwise(F.col("first.doc_id"))
    looked_up = windows.join(holders, "window").select("doc_id", "start", "end", twin.alias("twin_id"))
    found = found.where("window is null").drop("window").unionByName(looked_up)

    # Matches of one document that overlap or touch are parts of one passage.
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = found.groupBy("doc_id", "start", "end").agg(F.min("twin_id").alias("twin_id"))
    parts = spans.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return (
        parts.withColumn("passage", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("twin_id").alias("twin_id"))
        .drop("passage")
    )


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _passage_windows(text: Column, passages: Column, min_words: int) -> Column:
    """Start and hash of every window of ``min_words`` inside the passages."""

    @arrow_udf("array<struct<window:bigint,start:int>>")
    def windows(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts.cast(pa.binary()), passages.to_pylist()):
            words = _word_hashes(text.as_py())
            starts = [i for p in spans for i in range(p["start"], p["end"] - min_words + 1)]
            rows.append([{"window": _signed_hash(words[i : i + min_words].tobytes()), "start": i} for i in starts])
        return pa.array(rows, pa.list_(pa.struct([("window", pa.int64()), ("start", pa.int32())])))

    return windows(text, passages)


def _without_windows(text: Column, starts: Column, min_words: int) -> Column:
    """The text without the words of the windows that begin at ``starts``, nor the white space after each."""

    @arrow_udf("string")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, at in zip(texts.cast(pa.binary()), starts.to_pylist()):
            text = text.as_py()
            if at:
                begins = [m.start() for m in _WORD.finditer(text)] + [len(text)]
                gone = np.zeros(len(begins) - 1, bool)
                for i in at:
                    gone[i : i + min_words] = True
                text = text[: begins[0]] + b"".join(text[a:b] for a, b, g in zip(begins, begins[1:], gone) if not g)
            out.append(text)
        return pa.array(out, pa.binary()).cast(pa.string())

    return cut(text, starts)


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each passage of ``min_words`` or more left only where it stands first, by id and place.

    A word goes if a window of ``min_words`` around it occurs earlier; so every
    word that goes has a copy that stays. Ids must be whole numbers and unique;
    a document may end up empty, and one without id is left as it is.
    """
    spark = docs.sparkSession
    doc, found = fresh_name(docs, "doc_"), fresh_name(docs, "found_")
    spans = repeated_passages(docs.where(F.col(id_col).isNotNull()), min_words, id_col, text_col)
    per_doc = spans.groupBy(F.col("doc_id").alias(doc)).agg(F.collect_list(F.struct("start", "end")).alias(found))
    holders = docs.join(per_doc, F.col(id_col).cast("bigint") == F.col(doc))
    windows = holders.select(F.col(doc).alias("doc"), F.explode(_passage_windows(F.col(text_col), F.col(found), min_words)).alias("w")).select("doc", "w.*")
    path = output_path(spark, "repeats", uuid.uuid4().hex)
    with shuffles_freed(spark):
        windows = write_table(windows, f"{path}/windows")
    place = F.struct("doc", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"))
    later = windows.join(first, "window").where(place != F.col("first")).groupBy(F.col("doc").alias(doc)).agg(F.collect_list("start").alias(found))
    text = _without_windows(F.col(text_col), F.col(found), min_words).alias(text_col)
    return docs.join(later, F.col(id_col).cast("bigint") == F.col(doc), "left").select(*(text if c == text_col else F.col(c) for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that the documents share."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
