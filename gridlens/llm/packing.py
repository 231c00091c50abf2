"""Packing tokenised documents into training sequences of one length.

Documents are cut into full sequences, which need no search, and a remainder.
The remainders are packed by non-negative least squares: every combination of
up to three lengths that fills a sequence is a column, and the repeat counts
that best use up the histogram of remainders are solved for and rounded; what
is left is packed greedily, each piece into the fullest sequence that still
has room. Remainders are dealt evenly over groups of bounded size and each
group is packed by itself, so no task grows with the corpus. A group leaves at
most a few sequences partly empty.

Defined results: a null or empty text is the end token alone; repeated rows are
packed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.sources.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Remainders packed together in one task.
GROUP_PIECES = 50_000
#: Words whose ids a worker remembers before it starts afresh.
_CACHED_STEMS = 300_000
#: The same between two tasks.
_IDLE_STEMS = 100_000
#: Text encoded at once; the arrays of its words take some fifty times as much memory.
_SLICE_BYTES = 1_500_000
_LENGTH_BINS = 256
_SOLVER_STEPS = 150


class Ragged(NamedTuple):
    """Lists of numbers, one after another in ``values``."""

    values: np.ndarray
    lengths: np.ndarray

    def take(self, index: np.ndarray) -> Ragged:
        """The lists at ``index``, in that order."""
        first = np.cumsum(self.lengths) - self.lengths
        lengths = self.lengths[index]
        shift = first[index] - (np.cumsum(lengths) - lengths)
        return Ragged(self.values[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths)


class WordEncoder:
    """Encodes texts word by word, which is exact for a tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so the ids of a
    text are those of its words in order. This one also ignores case and parts
    letters from punctuation, so "Word," has the ids of "word" and of ",". The
    ids of such stems are remembered; the rest is array work for many texts at once.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.stems: dict[str, bytes] = {}
        # Which ids end a word, if the vocabulary marks them.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_words = np.zeros(max(vocabulary.values()) + 1, bool) if suffix else None
        if suffix:
            self.ends_words[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True

    def forget(self, limit: int) -> None:
        """Drop ids beyond ``limit`` words; frequent words came first and stay."""
        if len(self.stems) > limit:
            self.stems = dict(islice(self.stems.items(), limit // 2))

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Ids of each word, by way of lines of many words where the end of each can be told."""
        lines = [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)]
        if self.ends_words is not None and all(map(str.isalpha, words)):
            encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, "<u4") for e in encoded])
            stops = (np.flatnonzero(self.ends_words[ids]) + 1) * 4
            if len(stops) == len(words):
                flat = ids.tobytes()
                return [flat[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _encode_stems(self, stems: list[str]) -> Ragged:
        known = list(map(self.stems.get, stems))
        new = sorted((s for s, x in zip(stems, known) if x is None), key=str.isalpha)
        if new:
            self.forget(_CACHED_STEMS)
            learnt = {}
            for k in range(0, len(new), 2000):  # an encoding takes much more memory than its ids
                part = new[k : k + 2000]
                learnt.update(zip(part, self._encode_new(part)))
            self.stems.update(learnt)
            known = [learnt[s] if x is None else x for s, x in zip(stems, known)]
        return Ragged(np.frombuffer(b"".join(known), "<u4"), np.fromiter(map(len, known), np.int64, len(known)) // 4)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        # Case and a last comma or full stop are taken off where that leaves the ids as they are.
        spelt = words.dictionary
        low = pc.if_else(pc.match_substring(spelt, "<"), spelt, pc.ascii_lower(spelt))
        comma, stop = (pc.match_substring_regex(low, f"^[a-z\u00e0-\u00f6\u00f8-\u00ff]+[{c}]$") for c in ",.")
        stems = pc.if_else(pc.or_(comma, stop), pc.utf8_rtrim(low, ",."), low).dictionary_encode()
        ids = self._encode_stems(stems.dictionary.to_pylist() + ["", ",", "."])
        end = len(stems.dictionary) + np.where(comma, 1, np.where(stop, 2, 0))
        pairs = ids.take(np.column_stack([stems.indices.to_numpy(), end]).ravel())
        by_word = Ragged(pairs.values, pairs.lengths.reshape(-1, 2).sum(axis=1)).take(words.indices.to_numpy())
        token_ends = np.concatenate([[0], np.cumsum(by_word.lengths)])
        edges = token_ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [by_word.values[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> WordEncoder:
    # A task has one core. Threads of the tokenizer's own would each hold on to memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``_SLICE_BYTES`` of text each, or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


_PIECES = "doc_id {id}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def _cut(definition: bytes, size: int, end_token: int, with_ids: bool):
    """Arrow function from (doc_id, text) to the documents' pieces."""
    end = np.array([end_token], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for part in _slices(batch):
                rows, at = [], []
                for i, ids in enumerate(encoder.encode(part["text"])):
                    ids = np.concatenate([ids, end])
                    for start in range(0, len(ids), size):
                        piece = ids[start : start + size]
                        rows.append((start, len(piece), zlib.crc32(piece), len(ids), piece))
                        at.append(i)
                columns = [part["doc_id"].take(pa.array(at, pa.int64()))]
                columns += [pa.array(c, pa.int64()) for c in list(zip(*rows))[:4]]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns.append(pa.array([r[4].tobytes() for r in rows], pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
        # The worker process may go on to other work.
        encoder.forget(_IDLE_STEMS)
        pa.default_memory_pool().release_unused()

    return cut


@lru_cache(maxsize=4)
def _combinations(bins: int) -> np.ndarray:
    """Rows (a, b, c) with a >= b >= c >= 0 and a + b + c = bins: up to three lengths that fill a sequence."""
    return np.array([(a, b, bins - a - b) for a in range(bins, 0, -1) for b in range(min(a, bins - a), -1, -1) if bins - a - b <= b])


def _repeat_counts(histogram: np.ndarray, combos: np.ndarray) -> np.ndarray:
    """Non-negative x that minimises |A x - histogram|, A counting the lengths in each combination.

    Multiplicative updates keep x non-negative.
    """
    bins = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(c, weights=x, minlength=bins) for c in combos.T)
        total[0] = 0  # a length of zero is an unused place
        return total

    def gained(r: np.ndarray) -> np.ndarray:
        r = np.concatenate([[0.0], r[1:]])
        return r[combos].sum(axis=1)

    target = gained(histogram.astype(float))
    x = np.where(np.all((combos == 0) | (histogram[combos] > 0), axis=1), 1.0, 0.0)
    for _ in range(_SOLVER_STEPS):
        x *= target / np.maximum(gained(used(x)), 1e-9)
    return x


def pack_lengths(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length (1 to ``size``)."""
    bins = min(_LENGTH_BINS, size)
    width = -(-size // bins)
    bins = -(-size // width)
    binned = -(-lengths // width)  # rounded up, so that what fits in bins fits in tokens
    stacks = [[] for _ in range(bins + 1)]
    for i in np.argsort(lengths, kind="stable").tolist():
        stacks[binned[i]].append(i)
    combos = _combinations(bins)
    counts = np.rint(_repeat_counts(np.bincount(binned, minlength=bins + 1), combos)).astype(int)
    sequences: list[list[int]] = []
    for k in np.argsort(-counts, kind="stable").tolist():
        if not counts[k]:
            break
        combo = [b for b in combos[k].tolist() if b]
        for _ in range(counts[k]):
            if any(len(stacks[b]) < combo.count(b) for b in combo):
                break
            sequences.append([stacks[b].pop() for b in combo])

    # The rest, longest first, each into the fullest sequence with room for it.
    room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0
    for s, members in enumerate(sequences):
        left = size - int(lengths[members].sum())
        room[left].append(s)
        open_rooms |= 1 << left
    for i in sorted((i for st in stacks for i in st), key=lambda i: -lengths[i]):
        n = int(lengths[i])
        fitting = open_rooms >> n
        if fitting:
            left = n + (fitting & -fitting).bit_length() - 1
            s = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
            sequences[s].append(i)
        else:
            left, s = size, len(sequences)
            sequences.append([i])
        room[left - n].append(s)
        open_rooms |= 1 << (left - n)

    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for s, members in enumerate(sequences):
        number[members] = s
        offset[members] = np.cumsum(lengths[members]) - lengths[members]
    return number, offset


def _pack_group(size: int):
    def pack(table: pa.Table) -> pa.Table:
        number, offset = pack_lengths(table["length"].to_numpy(), size)
        # Odd numbers, the group in the upper half; full sequences have even ones.
        ids = (table["group"][0].as_py() << 32 | number) * 2 + 1
        return table.drop(["group"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    ``with_ids`` adds each piece's token ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_path, "rb") as fh:
        definition = fh.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = _PIECES.format(id=id_type) + (", ids binary" if with_ids else "")
    pieces = materialize(rows.mapInArrow(_cut(definition, sequence_tokens, end_token, with_ids), schema))
    full = pieces.where(F.col("length") == sequence_tokens)
    rest = pieces.where(F.col("length") < sequence_tokens)
    groups = max(1, -(-rest.count() // GROUP_PIECES))
    # The token ids stay where they are: only lengths are grouped, and each place is joined to its piece.
    numbered = rest.withColumn("piece", F.monotonically_increasing_id())
    packed = (
        numbered.drop("ids")
        .withColumn("group", F.pmod("piece", F.lit(groups)))
        .groupBy("group")
        .applyInArrow(_pack_group(sequence_tokens), f"{_PIECES.format(id=id_type)}, piece bigint, sequence_id bigint, offset bigint")
    )
    if with_ids:
        packed = numbered.select("piece", "ids").join(packed, "piece")
    packed = packed.drop("piece")
    alone = full.withColumn("sequence_id", 2 * F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))
    return alone.unionByName(packed)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; the tokenizers' folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, TOKENIZER_FILE))
