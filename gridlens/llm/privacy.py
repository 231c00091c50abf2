"""Personal data in texts: addresses and numbers by form, revealing words by co-occurrence.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. A text can give away a person without them: a name or nickname
that keeps turning up beside the same address stands for it. The corpus tells
which words do. For an entity e and a word t near it, the pointwise mutual
information of e and t is set against the information content of e; a word
that carries more than a given share of it discloses the entity and is
generalised wherever it occurs.

Near copies of one passage are one piece of evidence, not many: a pair needs
several passages of which no two share more than half of their words. Copies
add nothing to them and take nothing away.

Counts cover the whole corpus. Candidate words and disclosing words go to the
executors in blocks of a fixed size; more of them mean more passes, not more
memory. Defined results: a null text is an empty one; repeated rows are copies;
an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridlens.llm.columns import fresh_name, sha256_of
from gridlens.llm.passes import with_found_parts
from gridlens.sources.workspace import materialize

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
CONTEXT_WORDS = 10
#: Passages that must show a word beside an entity, near copies counting as one.
MIN_PASSAGES = 3
#: Share of an entity's information content that a word may carry.
DISCLOSURE = 0.8
#: Words that one pass over the corpus looks for.
BLOCK_TERMS = 500_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{2,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            last = m.end()


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _DOTTED.finditer(text):
        parts, at = m[0].split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                yield at, end
            at = end + 1


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _GROUPED.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _DIALLED.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the addresses and numbers in a text, by start and then kind."""
    found = []
    for order, (kind, finder) in enumerate(zip(KINDS, (_emails, _ips, _cards, _phones))):
        found += [(start, order, kind, end) for start, end in finder(text)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _passages(text: str) -> Iterator[tuple[int, list[int]]]:
    """For each entity: its hash and the hashes of the words around it."""
    reach = 40 * CONTEXT_WORDS
    for kind, start, end in find_entities(text):
        before = _WORD.findall(text[max(0, start - reach) : start].lower())[-CONTEXT_WORDS:]
        near = before + _WORD.findall(text[end : end + reach].lower())[:CONTEXT_WORDS]
        hashes = {_signed(w) for w in near}
        if hashes:
            yield _signed(f"{kind}:{text[start:end].lower()}"), sorted(hashes)


def _signed(word: str) -> int:
    h = xxhash.xxh64_intdigest(word.encode())
    return h - (1 << 64) if h >> 63 else h


def _passages_of(text: Column) -> Column:
    """The passages around a text's entities."""
    kind = pa.struct([("entity", pa.int64()), ("terms", pa.list_(pa.int64()))])

    @arrow_udf("array<struct<entity:bigint,terms:array<bigint>>>")
    def passages(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(kind.names, p)) for p in _passages(text or "")] for text in texts.to_pylist()]
        return pa.array(rows, pa.list_(kind))

    return passages(text)


def _terms_in(text: Column, terms: frozenset[int]) -> Column:
    """The hashes out of ``terms`` whose words occur in the text."""

    @arrow_udf("array<bigint>")
    def known(texts: pa.Array) -> pa.Array:
        hashes: dict[str, int] = {}
        rows = []
        for text in texts.to_pylist():
            found = set()
            for w in set(_WORD.findall((text or "").lower())):
                if w not in hashes:
                    hashes[w] = _signed(w)
                if hashes[w] in terms:
                    found.add(hashes[w])
            rows.append(list(found))
            if len(hashes) > BLOCK_TERMS:
                hashes.clear()
        return pa.array(rows, pa.list_(pa.int64()))

    return known(text)


def _blocks(terms: DataFrame, size: int) -> Iterator[frozenset[int]]:
    """The values of a one-column table in sets of at most ``size``."""
    block = []
    for row in terms.toLocalIterator():
        block.append(row[0])
        if len(block) == size:
            yield frozenset(block)
            block = []
    if block:
        yield frozenset(block)


def _independent(passages: DataFrame, pairs: DataFrame, min_passages: int) -> DataFrame:
    """The (entity, term) out of ``pairs`` with so many passages that are no near copies of each other.

    Each round takes one passage of a pair and drops its near copies; a pair
    with passages left after the others have been taken has enough.
    """
    pair = ["entity", "term"]
    rest = passages.select("entity", "terms", F.explode("terms").alias("term")).join(pairs, pair, "left_semi")
    for _ in range(min_passages - 1):
        taken = rest.groupBy(pair).agg(F.min("terms").alias("taken"))
        common = F.size(F.array_intersect("terms", "taken"))
        rest = materialize(rest.join(taken, pair).where(2 * common <= F.greatest(F.size("terms"), F.size("taken"))).drop("taken"))
    return rest.select(pair).distinct()


def disclosing_terms(
    docs: DataFrame,
    min_passages: int = MIN_PASSAGES,
    disclosure: float = DISCLOSURE,
    block_terms: int = BLOCK_TERMS,
    text_col: str = "text",
) -> DataFrame:
    """Hashes (column term) of the words that reveal an entity found elsewhere in the corpus."""
    text = F.col(text_col)
    passages = materialize(docs.select(F.explode(_passages_of(text)).alias("p")).select("p.*"))
    distinct = passages.groupBy("entity", "terms").agg(F.count(F.lit(1)).alias("n"))
    repeated = distinct.groupBy("entity").agg(F.sum("n").alias("n_entity"), F.count(F.lit(1)).alias("k")).where(F.col("k") >= min_passages)
    beside = distinct.join(repeated.drop("k"), "entity").select("*", F.explode("terms").alias("term"))
    pairs = beside.groupBy("entity", "n_entity", "term").agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("k"))
    pairs = materialize(pairs.where(F.col("k") >= min_passages).drop("k"))
    pairs = pairs.join(_independent(distinct, pairs.select("entity", "term"), min_passages), ["entity", "term"], "left_semi")
    pairs = materialize(pairs.select("n_entity", "term", "n_both"))
    counts = None
    for block in _blocks(pairs.select("term").distinct(), block_terms):
        found = docs.select(F.explode(_terms_in(text, block)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
        found = materialize(found)  # so that no task and no plan holds the words of two blocks
        counts = found if counts is None else counts.union(found)
    if counts is None:
        return pairs.select("term")
    total = docs.count()
    # PMI(e, t) >= disclosure * IC(e), with IC(e) = -log p(e) and PMI = IC(e) + log p(e | t).
    content = F.log2(F.lit(total) / F.least(F.col("n_entity"), F.lit(total)))
    pmi = content + F.log2(F.least(F.col("n_both") / F.col("n_term"), F.lit(1.0)))
    return materialize(pairs.join(counts, "term").where((content > 0) & (pmi >= disclosure * content)).select("term").distinct())


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _entity_spans(text: Column) -> Column:
    """Places of the text's entities."""

    @arrow_udf(_SPANS)
    def entities(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), e)) for e in find_entities(t or "")] for t in texts.to_pylist()], _SPANS_ARROW)

    return entities(text)


def _term_spans(text: Column, terms: frozenset[int]) -> Column:
    """Places where the words of ``terms`` occur in the text."""

    @arrow_udf(_SPANS)
    def occurrences(texts: pa.Array) -> pa.Array:
        rows = [
            [{"kind": TERM, "start": m.start(), "end": m.end()} for m in _WORD.finditer(t or "") if _signed(m[0].lower()) in terms]
            for t in texts.to_pylist()
        ]
        return pa.array(rows, _SPANS_ARROW)

    return occurrences(text)


def find_personal_data(docs: DataFrame, into: str = "spans", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with an array column ``into`` of (kind, start, end), offsets in code points.

    The kinds are those of :data:`KINDS`, and ``term`` for a word that reveals one of them.
    """
    text = F.col(text_col)
    blocks = _blocks(disclosing_terms(docs, text_col=text_col, **options), options.get("block_terms", BLOCK_TERMS))
    first, second = next(blocks, None), next(blocks, None)
    if first is None:
        return docs.withColumn(into, _entity_spans(text))
    if second is None:
        return docs.withColumn(into, F.concat(_entity_spans(text), _term_spans(text, first)))
    scans = (_term_spans(text, block) for block in chain([first, second], blocks))
    parts = fresh_name(docs, "parts_")
    found = with_found_parts(docs, text_col, scans, lambda spans: F.size(spans) > 0, parts)
    terms = F.flatten(F.coalesce(F.col(parts), F.array().cast(f"array<{_SPANS}>")))
    return found.withColumn(into, F.concat(_entity_spans(text), terms)).drop(parts)


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    """The text with each span's kind in its place; of spans that overlap, the first."""
    if text is None or not spans:
        return text
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at : s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]


def redact_personal_data(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets."""

    @arrow_udf("string")
    def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.to_pylist(), spans.to_pylist()), pa.string())

    spans = fresh_name(docs, "spans_")
    marked = find_personal_data(docs, into=spans, text_col=text_col, **options)
    return marked.withColumn(text_col, redacted(F.col(text_col), F.col(spans))).select(*docs.columns)


def _listed(spans: Column) -> Column:
    """kind:start:end of each span by start and then kind, joined by commas."""
    order = F.array(*(F.lit(k) for k in (*KINDS, TERM)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("s"), F.array_position(order, s["kind"]).alias("k"), s["end"].alias("e")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", F.get(order, (s["k"] - 1).cast("int")), s["s"], s["e"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans, kinds = F.col("spans"), F.col("spans.kind")
    return find_personal_data(docs).select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        sha256_of(_listed(F.filter(spans, lambda s: s["kind"] != TERM))).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
