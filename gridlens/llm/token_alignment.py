"""How two tokenizers cut the same texts, and which of their tokens go together.

Texts are shuffled by their full text first, so each distinct text is encoded
and aligned once, however many documents repeat it. The two encodings of a text
are compared by byte offsets: places where tokens of both end cut them into
groups, and the two tokens that end there are linked. How often two tokens are
linked is counted over all documents, a text's links as often as it occurs, and
each document's links are then measured by these counts. Last, the measures are
joined to the documents by the texts' digests.

Of two tokens that end together, the shorter one's bytes are the end of the
longer one's. A pair is therefore numbered by its longer token and the shorter
one's length, and the two vocabularies bound how many pairs there can be; only
tables of that size reach the driver or go to the executors.

Defined results: a text that is null or empty, or that one of the vocabularies
can't give back byte for byte, has no tokens, groups or links; repeated rows
are measured one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm.token_counts import ChunkedEncoder
from gridlens.sources.workspace import materialize

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Text that is encoded at a time, and the length from which one text is cut.
_SLICE_CHARS = 1_000_000
_CHUNK_CHARS = 50_000


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


#: How byte-level vocabularies part a text before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoder(definition: bytes) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to their ids by a ``tokenizers`` file, special strings taken as ordinary text.

    Where the file holds nothing but byte-level merges, numbered in their
    order, ``tiktoken`` gives the same ids in a fraction of the time.
    """
    parts = json.loads(definition)
    model, split = parts["model"], parts["pre_tokenizer"] or {}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
    special = {t["content"] for t in parts["added_tokens"]}
    vocabulary = {t: i for t, i in model["vocab"].items() if t not in special}
    alphabet = byte_level_alphabet()
    plain = (
        parts["normalizer"] is None
        and (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) == ("ByteLevel", False, True)
        and not (model.get("continuing_subword_prefix") or model.get("end_of_word_suffix") or model.get("dropout"))
        and len(vocabulary) == 256 + len(merges)
        and all(vocabulary.get(m.replace(" ", "")) == 256 + i for i, m in enumerate(merges))
    )
    if plain:
        ranks = {bytes(alphabet[c] for c in t): i for t, i in vocabulary.items()}
        fast = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [fast.encode_ordinary(t) for t in texts]
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Vocabulary:
    """The bytes of every token, by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        # Tokens with the same bytes are told apart by their place among them.
        seen: dict[bytes, int] = defaultdict(int)
        self.twin = np.zeros(len(tokens), np.int64)
        for i, token in enumerate(tokens):
            self.twin[i] = seen[token]
            seen[token] += 1
        self.twins = max(seen.values())

    def join(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Aligner:
    """Encodes texts with both tokenizers and compares where their tokens end."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.first = byte_level_encoder(byte_level)
        encoder = ChunkedEncoder(pieces)
        self.second = encoder.pieces
        alphabet = byte_level_alphabet()
        by_id = {i: t for t, i in Tokenizer.from_buffer(byte_level).get_vocab().items()}
        names = [by_id.get(i, "") for i in range(max(by_id) + 1)]
        self.a = Vocabulary([bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode() for t in names])
        self.b = Vocabulary([self._piece(i) for i in range(self.second.get_piece_size())])
        # Where no token holds a space after another character, encodings can be cut before a word.
        self.cuts = encoder.splices and not any(re.search(rb"[^ ] ", t) for t in self.a.tokens)
        self.first_a = np.cumsum(self.a.lengths + 1) - self.a.lengths - 1
        self.first_b = np.cumsum(self.b.lengths + 1) - self.b.lengths - 1 + int((self.a.lengths + 1).sum())
        self.twins = self.a.twins * self.b.twins
        self.n_pairs = (int((self.a.lengths + 1).sum()) + int((self.b.lengths + 1).sum())) * self.twins
        # Ids as text, with the sign that follows them, padded with zero bytes.
        signs = [(i, s) for i in range(len(self.a.tokens)) for s in ",|"] + [(i, s) for i in range(len(self.b.tokens)) for s in ",;"]
        self.written = np.array([f"{i}{s}" for i, s in signs], "S")
        self.written_length = np.char.str_len(self.written).astype(np.int64)

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def pair_numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each pair of tokens that end together, below ``n_pairs``."""
        by_a = self.a.lengths[a] >= self.b.lengths[b]
        longer = np.where(by_a, self.first_a[a] + self.b.lengths[b], self.first_b[b] + self.a.lengths[a])
        return longer * self.twins + self.a.twin[a] * self.b.twins + self.b.twin[b]

    def second_tokens(self) -> np.ndarray:
        """The second vocabulary's token in each pair, -1 for numbers without a pair."""
        ids_a, ids_b = defaultdict(list), defaultdict(list)
        for ids, vocabulary in ((ids_a, self.a), (ids_b, self.b)):
            for i, token in enumerate(vocabulary.tokens):
                ids[token].append(i)
        pairs = [(a, b) for a, t in enumerate(self.a.tokens) for k in range(len(t)) for b in ids_b.get(t[k:], ())]
        pairs += [(a, b) for b, t in enumerate(self.b.tokens) for k in range(1, len(t)) for a in ids_a.get(t[k:], ())]
        a, b = np.array(pairs, np.int64).T
        out = np.full(self.n_pairs, -1, np.int32)
        out[self.pair_numbers(a, b)] = b
        return out

    def _parts(self, text: str) -> list[str]:
        """The text, or if it is long its parts between two words, without the space there."""
        parts, start = [], 0
        while self.cuts and len(text) - start > 2 * _CHUNK_CHARS:
            found = re.compile(r"(?<=[A-Za-z.,]) (?=[A-Za-z])").search(text, start + _CHUNK_CHARS)
            if not found:
                break
            parts.append(text[start : found.start()])
            start = found.end()
        return [*parts, text[start:]]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts by both tokenizers, and how many of each belong to each text."""
        parts = [self._parts(t) for t in texts]
        flat = [p for ps in parts for p in ps]
        starts = np.cumsum([0] + [len(p) for p in parts])[:-1]
        out = []
        for encoded in (
            self.first([" " + p for p in flat]),
            self.second.encode(flat, num_threads=1),
        ):
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            out += [np.concatenate([np.array(e, np.int64) for e in encoded]), np.add.reduceat(sizes, starts)]
        return out[0], out[2], out[1], out[3]

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """For each text: tokens of both, groups, digest of the groups, and the numbers of its linked pairs."""
        nothing = (0, 0, 0, "", np.zeros(0, np.int32))
        if not texts:
            return []
        a, b, n_a, n_b = self.encode(texts)
        plain = [b" " + t.encode() for t in texts]
        size = np.fromiter(map(len, plain), np.int64, len(plain))
        len_a, len_b = self.a.lengths[a], self.b.lengths[b]
        end_a, end_b = np.cumsum(len_a), np.cumsum(len_b)
        last_a, last_b, ends = np.cumsum(n_a), np.cumsum(n_b), np.cumsum(size)
        whole = b"".join(plain)
        same = (
            np.array_equal(end_a[last_a - 1], ends) and np.array_equal(end_b[last_b - 1], ends)
            and self.a.join(a) == whole and self.b.join(b) == whole
        )
        if not same:
            if len(texts) == 1:
                return [nothing]
            half = len(texts) // 2
            return self.align(texts[:half]) + self.align(texts[half:])

        at = np.searchsorted(end_b, end_a)
        linked_a = np.flatnonzero(end_b[at] == end_a)
        linked_b = at[linked_a]
        pairs = self.pair_numbers(a[linked_a], b[linked_b]).astype(np.int32)
        groups = np.searchsorted(linked_a, last_a - 1) + 1  # groups up to each text's end

        # All ids in one row, each group's first tokens before its second ones.
        group_a = np.searchsorted(linked_a, np.arange(len(a)))
        group_b = np.searchsorted(linked_b, np.arange(len(b)))
        signs = np.empty(len(a) + len(b), np.int64)
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[linked_a], ends_b[linked_b] = 1, 1
        signs[np.arange(len(a)) + np.concatenate([[0], linked_b + 1])[group_a]] = 2 * a + ends_a
        signs[np.arange(len(b)) + (linked_a + 1)[group_b]] = 2 * (len(self.a.tokens) + b) + ends_b
        flat = self.written[signs].view(np.uint8)
        written = flat[flat != 0].tobytes()
        stops = np.cumsum(self.written_length[signs])[last_a + last_b - 1].tolist()

        out, text_start, pair_start = [], 0, 0
        for k, (stop, to) in enumerate(zip(stops, groups.tolist())):
            digest = hashlib.sha256(written[text_start : stop - 1]).hexdigest()
            out.append((int(n_a[k]), int(n_b[k]), to - pair_start, digest, pairs[pair_start:to]))
            text_start, pair_start = stop, to
        return out


@lru_cache(maxsize=2)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about a megabyte of text each, or a single row."""
    ends = np.cumsum(pc.utf8_length(batch["text"]).to_numpy().astype(np.int64))
    at = 0
    while at < len(ends):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _SLICE_CHARS)))
        yield batch.slice(at, stop - at)
        at = stop


_ALIGNED = "text_key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary"


def _align(byte_level: bytes, pieces: bytes):
    """Arrow function from distinct texts to their measures and linked pairs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for part in _slices(batch):
                n_a, n_b, n_groups, digests, links = zip(*aligner.align(part["text"].to_pylist()))
                packed = [pa.compress(x.tobytes(), "zstd", asbytes=True) if len(x) else b"" for x in links]
                counts = [pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups)]
                yield pa.RecordBatch.from_arrays(
                    [part["text_key"], part["copies"], *counts, pa.array(digests), pa.array(packed, pa.binary())],
                    ["text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
                )
        pa.default_memory_pool().release_unused()

    return align


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all linked pairs of a batch, and how many belong to each row."""
    sizes = batch["n_groups"].to_numpy()
    packed = zip(batch["links"].to_pylist(), sizes.tolist())
    return np.frombuffer(b"".join(pa.decompress(x, 4 * n, "zstd", asbytes=True) for x, n in packed if n), np.int32), sizes


def _count_pairs(n_pairs: int):
    """Arrow function that counts a partition's links by pair, a text's links once for each copy."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_pairs, np.int64)
        for batch in batches:
            links, sizes = _links(batch)
            copies = batch["copies"].to_numpy()
            total += np.bincount(links, minlength=n_pairs)
            again = copies > 1
            if again.any():
                more = np.repeat(again, sizes)
                np.add.at(total, links[more], np.repeat(copies[again] - 1, sizes[again]))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return count


def _measure(counts: np.ndarray, best: np.ndarray):
    """Arrow function that sums up each text's links by their counts over all documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, sizes = _links(batch)
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[0], np.cumsum(x[links].astype(np.int64))]) for x in (best, counts)]
            measured = [pa.array(s[ends] - s[ends - sizes]) for s in sums]
            names = ["text_key", "n_a", "n_b", "n_groups", "groups_sha256"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), batch["n_groups"], *measured], [*names, "n_links", "n_best", "count_sum"]
            )

    return measure


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: tokens, groups and links of its text under both tokenizers.

    ``n_best`` counts the links whose first token is the second one's most
    frequent partner, ``count_sum`` adds up how often each linked pair occurs
    in the table. ``groups_sha256`` is the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.
    """
    with open(byte_level_path, "rb") as fh:
        byte_level = fh.read()
    with open(piece_path, "rb") as fh:
        pieces = fh.read()
    aligner = _aligner(byte_level, pieces)
    key = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    distinct = rows.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = materialize(
        distinct.select("text", "copies", key.alias("text_key")).mapInArrow(_align(byte_level, pieces), _ALIGNED)
    )
    counts = np.zeros(aligner.n_pairs, np.int64)
    totals = aligned.mapInArrow(_count_pairs(aligner.n_pairs), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = totals.toArrow()  # no more rows than the vocabularies have pairs
    counts[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    second, most = aligner.second_tokens(), np.zeros(len(aligner.b.tokens), np.int64)
    seen = np.flatnonzero(counts)
    np.maximum.at(most, second[seen], counts[seen])
    best = np.zeros(aligner.n_pairs, bool)
    best[seen] = counts[seen] == most[second[seen]]
    fields = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint"
    measured = aligned.mapInArrow(_measure(counts, best), f"text_key binary, {fields}")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return (
        rows.select("doc_id", key.alias("text_key"))
        .join(measured, "text_key", "left")
        .select("doc_id", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    )


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The two tokenizers compared on every document; their folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
