"""Ranked search of whole documents by the words they share with a query.

A document is a vector of impacts, one for each word, which grow with the
word's occurrences and shrink with the document's length; a query weighs its
words by their rarity. The score is the product of the two vectors in whole
numbers. Only words that some query holds can count, so only these are kept.

Each partition's vectors are ordered by length and taken in buckets, longest
first. By the Cauchy-Schwarz inequality no vector of a bucket can score more
than the product of the lengths; buckets that can't reach a query's k-th best
score so far are passed over. Inside a bucket the query's heaviest coordinates
are added up, the rest is bounded by the lengths that remain, and only vectors
whose bound reaches the k-th best score are scored in full. The first such
scores come from the longest vectors of the whole table.

Queries go to the executors in blocks of bounded size; a larger set takes more
passes over the documents, each with its own statistics of the same table.

Defined results: a null text has no words, and a document or query without
words is never ranked; repeated documents are ranked one by one, repeated
queries each get their own ranks; of equal scores the smaller id comes first
and an unknown id last; an empty table gives an empty result. Other columns
are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.decontamination import normalised_words
from gridlens.sources.workspace import materialize

TOP_K = 10
#: Characters of query text that one pass holds in memory.
BLOCK_CHARS = 2_000_000
#: Share of the vectors, the longest ones, that give the first k-th best scores.
FIRST_SHARE = 0.02
#: Share of a document's length penalty that follows its number of words, in hundredths.
LENGTH_WEIGHT = 75
# Bounds are worked out in floating point; this covers their rounding.
_SLACK = 1 + 1e-9


class Queries:
    """A block of queries as weighted words."""

    def __init__(self, texts: list[str]):
        self.counts = [Counter(normalised_words(t.encode())) for t in texts]
        self.words = {w: i for i, w in enumerate(dict.fromkeys(w for c in self.counts for w in c))}

    def weighted(self, n_documents: int, holders: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Word numbers and weights of each query, heaviest first; ``holders`` counts the documents with a word."""
        out = []
        for counts in self.counts:
            weights = {
                self.words[w]: n * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders.get(self.words[w], 0) + 1)))
                for w, n in counts.items()
            }
            order = sorted(weights, key=lambda i: (-weights[i], i))
            out.append((np.array(order, np.int64), np.array([weights[i] for i in order], np.int64)))
        return out


def _word_counts(known: dict[bytes, int]):
    """Arrow function from (doc_id, text) to the known words of every document that has any words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, words, times, ends = [], [], [], [], [0]
            for row, text in enumerate(batch["text"].cast(pa.binary())):
                terms = normalised_words(text.as_py() or b"")
                if not terms:
                    continue
                found = np.fromiter(map(known.get, terms, repeat(-1)), np.int32, len(terms))
                distinct, counts = np.unique(found[found >= 0], return_counts=True)
                kept.append(row)
                sizes.append(len(terms))
                words.append(distinct)
                times.append(counts.astype(np.int32))
                ends.append(ends[-1] + len(distinct))
            if kept:
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(kept)),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(words))),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(times))),
                    ],
                    ["doc_id", "n_words", "words", "times"],
                )

    return count


class Bucket:
    """Some impact vectors, with the documents that hold each word."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["doc_id"]
        self.lengths = batch["vector_length"].to_numpy()
        lists = batch["words"]
        self.starts = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        self.words = lists.flatten().to_numpy()
        self.impacts = batch["impacts"].flatten().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        order = np.argsort(self.words, kind="stable")
        self.by_word, self.holder, self.held = self.words[order], owner[order], self.impacts[order]
        self._places: np.ndarray | None = None

    def places(self) -> np.ndarray:
        """Each document's place in the order of ids, unknown ones last."""
        if self._places is None:
            order = pc.sort_indices(self.ids, null_placement="at_end").to_numpy()
            self._places = np.empty(len(order), np.int64)
            self._places[order] = np.arange(len(order))
        return self._places

    def candidates(self, words: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """Documents whose score may reach ``least``, by the query's heaviest words and a bound for the others."""
        longest = self.lengths.max()
        rest = np.sqrt(np.append(np.cumsum((weights.astype(float) ** 2)[::-1])[::-1], 0.0))
        if rest[0] * longest * _SLACK < least:
            return np.zeros(0, np.int64)
        # So many words that the others together can't bring half of the score.
        focus = int(np.argmax(rest * longest <= least / 2))
        score, squares = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        first, last = np.searchsorted(self.by_word, words[:focus], "left"), np.searchsorted(self.by_word, words[:focus], "right")
        for w, a, b in zip(weights[:focus].tolist(), first.tolist(), last.tolist()):
            held = self.held[a:b].astype(float)
            score[self.holder[a:b]] += w * held
            squares[self.holder[a:b]] += held * held
        bound = score + rest[focus] * np.sqrt(np.maximum(self.lengths**2 * _SLACK - squares, 0))
        return np.flatnonzero(bound * _SLACK >= least)

    def scores(self, rows: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        sizes = np.diff(self.starts)[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[rows] - (ends - sizes), sizes) + np.arange(sizes.sum())
        total = np.concatenate([[0], np.cumsum(weight_of[self.words[at]] * self.impacts[at])])
        return total[ends] - total[ends - sizes]


def _best(queries: list[tuple[np.ndarray, np.ndarray]], n_words: int, k: int, least: list[int]):
    """Arrow function from impact vectors, longest first, to the partition's k best for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        bar = list(least)
        weight_of, id_type = np.zeros(n_words, np.int64), None
        for batch in batches:
            if not len(batch):
                continue
            bucket = Bucket(batch)
            id_type = bucket.ids.type
            for q, (words, weights) in enumerate(queries):
                rows = bucket.candidates(words, weights, bar[q])
                if not len(rows):
                    continue
                weight_of[words] = weights
                scores = bucket.scores(rows, weight_of)
                weight_of[words] = 0
                rows, scores = rows[scores >= bar[q]], scores[scores >= bar[q]]
                order = np.lexsort((bucket.places()[rows], -scores))[:k]
                ids = bucket.ids.take(pa.array(rows[order])).to_pylist()
                merged = best[q] + [(-s, i is None, i) for s, i in zip(scores[order].tolist(), ids)]
                best[q] = sorted(merged, key=lambda x: x if x[2] is not None else x[:2])[:k]
                if len(best[q]) == k:
                    bar[q] = max(bar[q], -best[q][-1][0])
        found = [(q, i, -s) for q, rows in enumerate(best) for s, _, i in rows]
        if found:
            numbers, ids, scores = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())],
                ["query", "doc_id", "score"],
            )

    return search


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rank_block(rows: DataFrame, texts: list[str], k: int) -> DataFrame:
    """(query, doc_id, score, rank) for one block of queries, numbered as in ``texts``."""
    queries = Queries(texts)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = materialize(
        rows.mapInArrow(_word_counts(queries.words), f"doc_id {id_type}, n_words bigint, words array<int>, times array<int>")
    )
    n_documents, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    # One row for each word of the block at most.
    holders = dict(counted.select(F.explode("words").alias("w")).groupBy("w").count().toLocalIterator())
    length = F.expr(f"{100 - LENGTH_WEIGHT}L + ({LENGTH_WEIGHT}L * n_words * {n_documents}L) div {max(1, total)}L")
    impacts = F.expr("transform(times, t -> int((1000000000L * t) div (1000L * t + 8L * penalty)))")
    squares = F.aggregate("impacts", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    vectors = materialize(
        counted.where(F.size("words") > 0)
        .withColumn("penalty", length)
        .select("doc_id", "words", impacts.alias("impacts"))
        .withColumn("vector_length", F.sqrt(squares))
        .sortWithinPartitions(F.desc("vector_length"))
    )
    weighted = queries.weighted(n_documents, holders)
    schema = f"query int, doc_id {id_type}, score bigint"
    cut = vectors.agg(F.percentile_approx("vector_length", 1 - FIRST_SHARE)).first()[0] or 0.0
    longest, others = vectors.where(F.col("vector_length") >= cut), vectors.where(F.col("vector_length") < cut)
    start = [1] * len(weighted)  # a score of zero is no match
    first = materialize(_top(longest.mapInArrow(_best(weighted, len(queries.words), k, start), schema), k))
    for q, score in first.where(F.col("rank") == k).select("query", "score").toLocalIterator():
        start[q] = max(1, score)
    rest = others.mapInArrow(_best(weighted, len(queries.words), k, start), schema)
    return _top(first.drop("rank").unionByName(rest), k)


def _blocks(queries: DataFrame, block_chars: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the queries in blocks of bounded size; only one is in the driver's memory."""
    ids, texts, size = [], [], 0
    for row in queries.where("text is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= block_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if texts:
        yield ids, texts


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each query best, with rank (from 1) and score."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text"))
    spark, id_field = docs.sparkSession, asked.schema["item_id"].dataType.simpleString()
    out = None
    for ids, texts in _blocks(asked, block_chars):
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {id_field}")
        ranked = _rank_block(rows, texts, k).join(names, "query").select("item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.unionByName(ranked)
    if out is None:
        doc_field = rows.schema["doc_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {id_field}, rank int, doc_id {doc_field}, score bigint")
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
