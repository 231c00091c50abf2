"""How predictable each document is to a model of all the others, by stupid backoff.

The model is the corpus's counts of words and of runs of up to ``ORDER`` words.
A word scores log(count(run) / count(run without the word)) for the longest run
ending in it that another document has; each word by which that run is shorter
than it could be costs log(0.4). A word by itself scores log(count(word) / all
words). A document's own words are taken out of every count, so it can't vouch
for itself.

The counts are tables. Documents are gathered in chunks of bounded size. For one
length of run after the other, each chunk sends its distinct runs, sorted by hash
and cut at the same hashes as every other chunk's, with their counts. The pieces
of one range of hashes meet in one group, and each gets back the corpus's totals
in the order of its runs, so the runs themselves travel only once. A run is
looked up only if both shorter runs inside it occur in another document, as it
can't occur there otherwise. A frequent run is sent once by each chunk, however
often it occurs, and what is sent grows in proportion to the corpus.

Defined results: a null or empty text has no words and no score; the first word
has no predecessor and is scored by its own count, the second has one; a word that no other
document has counts as seen once; repeated rows are documents of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.workspace import output_path, shuffles_freed, write_table

BACKOFF = 0.4
#: Words in the longest runs that are counted.
ORDER = 3
#: UTF-8 bytes of text in a chunk (more only if one document is longer).
CHUNK_BYTES = 8_000_000
#: Chunks in one stored file; readers hold a file's chunks at once.
CHUNKS_PER_FILE = 4
#: Most runs in one range of hashes, about.
RANGE_RUNS = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)

_CHUNK = pa.schema(
    [("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("vocabulary", pa.binary()), ("words", pa.binary())]
)
_CHUNK_DDL = "chunk bigint, doc_ids array<bigint>, ends array<bigint>, vocabulary binary, words binary"
_RUNS = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("runs", pa.binary()), ("counts", pa.binary())])
_RUNS_DDL = "part bigint, chunk bigint, runs binary, counts binary"
_TOTALS = pa.schema([("chunk", pa.int64()), ("length", pa.int64()), ("part", pa.int64()), ("totals", pa.binary())])
_TOTALS_DDL = "chunk bigint, length bigint, part bigint, totals binary"


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers, compressed: first their first bytes, then their second ones and so on, as small numbers' last bytes are all 0."""
    data = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8) if size else np.empty(0, np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, size // width).T).view(kind).ravel()


def _chunk(ids: list, texts: list[pa.Array]) -> pa.RecordBatch:
    """One row: the documents' words as numbers into a list of word hashes."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(pa.concat_arrays(texts), "")))
    words = split.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    number, real = words.indices.to_numpy(), np.ones(len(words), bool)
    if (blank := pc.index(words.dictionary, "").as_py()) >= 0:  # white space at a text's edge
        real = number != blank
    ends = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy()[1:]]
    row = [uuid.uuid4().int >> 65, ids, ends, hashes.tobytes(), _packed(number[real].astype(np.uint32))]
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _CHUNK)], schema=_CHUNK)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to chunks."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, 200):
            part = batch.slice(k, 200)
            ids += part["doc_id"].to_pylist()
            texts.append(part["text"])
            size += pc.sum(pc.binary_length(part["text"])).as_py() or 0
            if size >= CHUNK_BYTES:
                yield _chunk(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield _chunk(ids, texts)


def _runs(words: np.ndarray, doc: np.ndarray, others: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the last words of the chunk's runs that are a word longer than the last of ``others``, and the runs' hashes.

    Runs whose first or last words, all but one, no other document has are left out.
    """
    if not others:
        return np.arange(len(words)), words
    first, seen = len(others), others[-1] > 0
    ends = np.flatnonzero((doc[first:] == doc[: max(len(doc) - first, 0)]) & seen[first:] & seen[first - 1 : -1]) + first
    hashes = words[ends - first]
    for k in range(first - 1, -1, -1):
        hashes = ((hashes * _MIX) ^ (words[ends - k] + (hashes >> np.uint64(31)))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
    return ends, hashes


def _in_others(ends: np.ndarray, hashes: np.ndarray, doc: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each word of the chunk, how often other documents have the run that ends there.

    ``totals`` has the corpus's counts of the chunk's distinct runs, by hash.
    """
    others = np.zeros(len(doc), np.int64)
    if len(ends):
        order = np.argsort(hashes, kind="stable")  # a run's documents stay in order
        ends, hashes = ends[order], hashes[order]
        new_run = np.concatenate([[False], hashes[1:] != hashes[:-1]])
        own = np.cumsum(new_run | np.concatenate([[False], doc[ends[1:]] != doc[ends[:-1]]]))
        others[ends] = totals[np.cumsum(new_run)] - np.bincount(own)[own]
    return others


def _counted(chunk: dict, totals: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The chunk's words, their documents' numbers, and for each length in ``totals`` the counts in other documents."""
    words = np.frombuffer(chunk["vocabulary"], np.uint64)[_unpacked(chunk["words"], np.uint32)]
    doc = np.repeat(np.arange(len(chunk["ends"])), np.diff([0, *chunk["ends"]]))
    found: dict[int, list] = {}
    for row in totals.sort_by([("length", "ascending"), ("part", "ascending")]).to_pylist():
        found.setdefault(row["length"], []).append(_unpacked(row["totals"], np.int64))
    others: list[np.ndarray] = []
    for parts in found.values():
        others.append(_in_others(*_runs(words, doc, others), doc, np.concatenate(parts)))
    return words, doc, others


def _send_runs(n_parts: int):
    """Arrow function from a chunk and the totals so far to its runs of the next length, a row for each range of hashes."""
    starts = np.array([(k << 64) // n_parts for k in range(1, n_parts)], np.uint64)

    def send_runs(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        chunk = chunks.to_pylist()[0]
        runs, counts = np.unique(_runs(*_counted(chunk, totals))[1], return_counts=True)
        cuts = np.searchsorted(runs, starts)
        rows = [
            (part, chunk["chunk"], _packed(np.diff(r, prepend=np.uint64(0))), _packed(n))
            for part, (r, n) in enumerate(zip(np.split(runs, cuts), np.split(counts, cuts))) if len(r)
        ]
        return pa.Table.from_pylist([dict(zip(_RUNS.names, row)) for row in rows], _RUNS)

    return send_runs


def _add_up(length: int):
    """Arrow function from all chunks' runs in one range of hashes to their totals in the corpus."""

    def add_up(sent: pa.Table) -> pa.Table:
        runs = [np.cumsum(_unpacked(r, np.uint64), dtype=np.uint64) for r in sent["runs"].to_pylist()]
        counts = np.concatenate([_unpacked(n, np.int64) for n in sent["counts"].to_pylist()])
        _, place = np.unique(np.concatenate(runs), return_inverse=True)
        totals = np.bincount(place, weights=counts).astype(np.int64)[place]
        packed = [_packed(t) for t in np.split(totals, np.cumsum([len(r) for r in runs])[:-1])]
        columns = [sent["chunk"], pa.array([length] * len(packed), pa.int64()), sent["part"], pa.array(packed, pa.binary())]
        return pa.table(columns, schema=_TOTALS)

    return add_up


def _score(total_words: int):
    """Arrow function from a chunk and all totals to the scores of its documents."""

    def score(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        chunk = chunks.to_pylist()[0]
        n_words = np.diff([0, *chunk["ends"]])
        _, doc, others = _counted(chunk, totals)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(n_words) - n_words, n_words)  # in the document
        shorter = others[0] if others else np.zeros(len(doc), np.int64)
        logs = np.log(np.maximum(shorter, 1) / np.maximum(total_words - n_words[doc], 1))
        for length, runs in enumerate(others[1:], 2):
            logs[place >= length - 1] += np.log(BACKOFF)
            seen = np.flatnonzero(runs)
            logs[seen] = np.log(runs[seen] / shorter[seen - 1])
            shorter = runs
        sums = np.bincount(doc, weights=logs, minlength=len(n_words))
        mean = [s / n if n else None for s, n in zip(sums.tolist(), n_words.tolist())]
        columns = [pa.array(chunk["doc_ids"], pa.int64()), pa.array(n_words, pa.int64()), pa.array(mean, pa.float64())]
        return pa.table(columns, ["doc_id", "n_words", "log_score"])

    return score


def score_documents(docs: DataFrame, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its words and their mean log score, None without words.

    The model counts runs of up to ``order`` words.
    """
    spark = docs.sparkSession
    path = output_path(spark, "language_model", uuid.uuid4().hex)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    chunks = write_table(rows.mapInArrow(_gather, _CHUNK_DDL), f"{path}/chunks", rows_per_file=CHUNKS_PER_FILE)
    total = chunks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    n_parts = max(spark.sparkContext.defaultParallelism, total // RANGE_RUNS)
    totals = spark.createDataFrame([], _TOTALS_DDL)
    for length in range(1, order + 1):
        sent = chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(_send_runs(n_parts), _RUNS_DDL)
        with shuffles_freed(spark):
            added = write_table(sent.groupBy("part").applyInArrow(_add_up(length), _TOTALS_DDL), f"{path}/{length}")
        totals = totals.unionByName(added)
    scored = chunks.groupBy("chunk").cogroup(totals.groupBy("chunk"))
    return scored.applyInArrow(_score(total), "doc_id bigint, n_words bigint, log_score double")


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log score per word of every document."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
