"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
hashes. Two fingerprints that differ in at most d bits agree up to one bit in
at least one of d // 2 + 1 segments, so each fingerprint looks up the small
Hamming ball of radius one around each of its segments in a table of segments;
the whole distance is then checked inside the join. Documents count as near
copies if a chain of such links joins them.

Exact copies share a fingerprint and enter the search once, however many there
are. Defined results: a text without words (or null) has fingerprint zero and
is compared like any other; a text shorter than a shingle is one shingle;
repeated rows are copies of each other; a null id is ignored when a group's
smallest id is taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridlens.llm.columns import fresh_name
from gridlens.llm.components import connected_components
from gridlens.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of one UTF-8 text, ASCII letters in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[starts[i] : stops[i]], HASH_SEED) for i in range(last)]
    octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed long with the same 64 bits."""

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.fromiter(
            (fingerprint(x.as_py() or b"", shingle_words) for x in texts.cast(pa.binary())), np.uint64, len(texts)
        )
        return pa.array(prints.view(np.int64))

    return simhash(text)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the segments, of which one differs in a single bit at most."""
    n = max_distance // 2 + 1
    edges = [64 * k // n for k in range(n + 1)]
    return [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints (column fp) with at most ``max_distance`` differing bits.

    Of two segments that differ in one bit, only the one with the bit set looks
    the other up, which halves the ball and finds each such pair once.
    """
    tables, probes = [], []
    for k, (low, width) in enumerate(_segments(max_distance)):
        part = F.shiftrightunsigned("fp", low)
        if low + width < 64 or low:
            part = part.bitwiseAND(F.lit((1 << width) - 1))
        masks = F.array(*(F.lit((1 << b) - (1 << 64 if b == 63 else 0)) for b in range(width)))
        ball = F.transform(F.filter(masks, lambda m: part.bitwiseAND(m) != 0), lambda m: part.bitwiseXOR(m))
        tables.append(F.struct(F.lit(k).alias("segment"), part.alias("key")))
        near = F.concat(F.array(part), ball) if max_distance else F.array(part)
        probes.append(F.arrays_zip(F.array_repeat(F.lit(k), F.size(near)).alias("segment"), near.alias("key")))
    table = prints.select(F.col("fp").alias("b"), F.explode(F.array(*tables)).alias("at")).select("b", "at.*")
    probe = prints.select(F.col("fp").alias("a"), F.explode(F.concat(*probes)).alias("at")).select("a", "at.*")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    found = probe.alias("p").join(
        table.alias("t"), (F.col("p.segment") == F.col("t.segment")) & (F.col("p.key") == F.col("t.key")) & close
    )
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """For each distinct fingerprint of ``prints`` (doc_id, fp): its group and the group's first document."""
    first = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("id")))
    roots = connected_components(fingerprint_links(first.select("fp"), max_distance))
    grouped = materialize(
        first.join(roots, first["fp"] == roots["node"], "left").select("fp", "id", F.coalesce("root", "fp").alias("root"))
    )
    # Nulls come last: a group's first document is the one with the smallest id that is known.
    order = F.struct(F.col("id").isNull(), "id", "fp")
    heads = grouped.groupBy("root").agg(F.min(order).alias("h")).select("root", "h.id", F.col("h.fp").alias("head_fp"))
    return grouped.select("fp", "root").join(heads.withColumnRenamed("id", "component_id"), "root")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its fingerprint in hex and the smallest id of its group of near copies."""
    prints = materialize(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp"))
    )
    groups = _groups(prints, max_distance)
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id."""
    fp, key = fresh_name(docs, "fp_"), fresh_name(docs, "key_")
    marked = docs.withColumn(fp, fingerprint_column(F.col(text_col), shingle_words))
    prints = materialize(marked.select(F.col(id_col).alias("doc_id"), F.col(fp).alias("fp")))
    # Keyed on fingerprint and id together, so that many exact copies don't meet in one task.
    heads = _groups(prints, max_distance).where("fp = head_fp").select(F.xxhash64("fp", "component_id").alias(key))
    kept = marked.withColumn(key, F.xxhash64(fp, id_col)).join(heads, key)
    return kept.dropDuplicates([key]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
