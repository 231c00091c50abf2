"""Near-duplicate documents by the words they share in a row, with MinHash.

A document is the set of its runs of five words. Two documents are linked if
their sets overlap by the given share of what they hold together, and they are
near copies if a chain of links joins them.

Each set gets a SuperMinHash signature (Ertl 2017): every element ranks all
places of the signature by its own random permutation, and a place keeps the
lowest rank. Ranks are dealt level by level; once each place has one, later
levels can't change it, so long documents need a few levels only. Sets that
agree in one band of their signatures are candidates, and a link is accepted
only after the whole sets have been compared.

Large groups are linked without comparing all their pairs. Equal sets are one
node from the start. In every band the member with the most partners is
compared with the others, which joins most of a group at once. What may still
be linked then lies in bands with several groups. There, sets are ordered by
how rare their elements are, and only sets that share an element early enough
to agree on the rest are compared, which misses none of their links.

Defined results: ASCII letters count in lower case; a text with fewer words
than a run is one run; a text without words, or null, has an empty set and no
links; repeated rows are copies of each other; a null id is ignored when a
group's smallest id is taken; an empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.sources.workspace import materialize

SHINGLE_WORDS = 5
#: Least size of the intersection, in hundredths of the union.
MIN_OVERLAP = 85
#: At the least overlap, all bands miss a pair once in ten million times.
BANDS = 28
BAND_PLACES = 5
_SLICE_BYTES = 4_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    spelt = split.flatten().dictionary_encode()
    blank = spelt.dictionary.to_pylist()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in blank), np.uint64, len(blank))
    empty = pc.index(spelt.dictionary, "").as_py()
    codes, ends = spelt.indices.to_numpy(), split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
    if empty >= 0:  # white space at either end of a text splits off an empty word
        real = codes != empty
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
        codes = codes[real]
    hashes = known[codes] if len(known) else np.zeros(0, np.uint64)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs = runs * _STEP + hashes[k : k + len(runs)]
    runs = _mixed(runs)
    out = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if b - a >= words:
            found = np.sort(runs[a : b - words + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = whole * _STEP + h
            out.append(_mixed(whole + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """SuperMinHash signature of each set, one row per set; all sets have elements."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    best = np.full((len(sets), places), np.iinfo(np.uint64).max, np.uint64)
    flat = best.reshape(-1)
    swaps: list[np.ndarray] = []
    for level in range(places):
        if not len(elements):
            break
        drawn = _mixed(elements + np.uint64(int(_STEP) * (level + 1) % 2**64))
        # The next step of each element's shuffle swaps places ``level`` and ``other``.
        other = (level + ((drawn >> np.uint64(32)) * np.uint64(places - level) >> np.uint64(32)).astype(np.int64)).astype(np.int32)
        place = other.copy()
        for earlier in range(level - 1, -1, -1):
            place[place == swaps[earlier]] = earlier
        rank = (np.uint64(level) << np.uint64(32)) | (drawn & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, owner * places + place, rank)
        swaps.append(other)
        open_sets = best.max(axis=1) >= np.uint64(level + 1) << np.uint64(32)
        going = open_sets[owner]
        if not going.all():
            elements, owner = elements[going], owner[going]
            swaps = [s[going] for s in swaps]
    return best


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of each signature."""
    keys = np.zeros((len(signature), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    parts = signature.reshape(len(signature), bands, -1)
    for k in range(parts.shape[2]):
        keys = _mixed(keys * _STEP + parts[:, :, k])
    return keys.view(np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a few megabytes of text each, or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _SLICE_BYTES)))
        yield batch.slice(at, stop - at)
        at = stop


def _sketch(words: int, bands: int, band_places: int):
    """Arrow function from (doc_id, text, text_key) to each document's set size, digest and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                sets = shingle_sets(part["text"], words)
                filled = [s for s in sets if len(s)]
                keys = iter(_band_keys(signatures(filled, bands * band_places), bands).tolist() if filled else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        part["text_key"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_key", "n_shingles", "node", "bands"],
                )

    return sketch


def _elements(words: int):
    """Arrow function from (node, text) to the node's set."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                sets = [s.view(np.int64) for s in shingle_sets(part["text"], words)]
                yield pa.RecordBatch.from_arrays([part["node"], pa.array(sets, pa.list_(pa.int64()))], ["node", "items"])

    return elements


def _may_overlap(common: Column, a: Column, b: Column, least: int) -> Column:
    """Whether sets of sizes a and b with ``common`` shared elements overlap by ``least`` hundredths."""
    return 100 * common >= least * (a + b - common)


def _verified(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets overlap enough."""
    one = sets.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    two = sets.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    return (
        pairs.join(one, "a").join(two, "b")
        .where(_may_overlap(common, F.size("items_a"), F.size("items_b"), least))
        .select("a", "b")
    )


def _set_links(rows: DataFrame, sketches: DataFrame, words: int, least: int) -> DataFrame:
    """Links (a, b) between different sets that join every group of near copies."""
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min(F.struct("text_key", "n_shingles", "bands")).alias("s")
    ).select("node", "s.*")
    keyed = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = materialize(keyed.join(shared, "band"))
    partners = members.groupBy("node").agg(F.sum("members").alias("partners"))
    texts = partners.join(nodes.select("node", "text_key"), "node").select("node", "text_key")
    one_each = rows.select("text_key", "text").join(texts, "text_key").dropDuplicates(["node"])
    sets = materialize(one_each.select("node", "text").mapInArrow(_elements(words), "node binary, items array<bigint>"))

    # In each band, the member with the most partners against the others.
    ranked = members.join(partners, "node")
    centres = ranked.groupBy("band").agg(F.max(F.struct("partners", "node", "n")).alias("c"))
    stars = (
        ranked.join(centres, "band")
        .where((F.col("node") != F.col("c.node")) & _may_overlap(F.least("n", "c.n"), F.col("n"), F.col("c.n"), least))
        .select(F.col("node").alias("a"), F.col("c.node").alias("b"))
        .distinct()
    )
    links = materialize(_verified(stars, sets, least))

    # Bands whose members are in several groups by now may hold further links.
    roots = materialize(connected_components(links))
    grouped = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = grouped.groupBy("band").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r <> s")
    left = grouped.join(mixed.select("band"), "band").select("node", "root").distinct()
    held = materialize(sets.join(left, "node").select("node", "root", F.size("items").alias("n"), F.explode("items").alias("item")))
    holders = held.groupBy("item").agg(F.count(F.lit(1)).alias("holders"))
    # Elements in one order for all sets, rare ones first. What two sets share lies at or after their
    # first common element, so that element must leave enough of both.
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "item"))
    rare = held.join(holders, "item").withColumn("rest", F.col("n") - place + 1)
    rare = materialize(rare.where((F.col("holders") > 1) & (100 * F.col("rest") >= least * F.col("n"))))
    x, y = rare.alias("x"), rare.alias("y")
    allowed = _may_overlap(F.least("x.rest", "y.rest"), F.col("x.n"), F.col("y.n"), least)
    more = x.join(y, (F.col("x.item") == F.col("y.item")) & (F.col("x.root") < F.col("y.root")) & allowed)
    pairs = more.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    return links.union(_verified(pairs, sets, least))


def near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_overlap: int = MIN_OVERLAP,
    bands: int = BANDS,
    band_places: int = BAND_PLACES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its set's size, its group's smallest id, and whether that is its own."""
    key = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("text_key", key)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketches = materialize(
        rows.mapInArrow(
            _sketch(shingle_words, bands, band_places),
            f"doc_id {id_type}, text_key binary, n_shingles bigint, node binary, bands array<bigint>",
        )
    )
    roots = connected_components(_set_links(rows, sketches, shingle_words, min_overlap))
    first = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    grouped = materialize(first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    heads = grouped.groupBy("root").agg(F.min("id").alias("component_id"), F.sum("copies").alias("size"))
    # Documents without near copies are their own group and need no join.
    groups = grouped.select("node", "root").join(heads.where("size > 1"), "root").select("node", "component_id")
    return (
        sketches.select("doc_id", "n_shingles", "node")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group of every document by shared runs of words."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
