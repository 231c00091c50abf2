"""Search, near copies by MinHash, and tokenizer alignment against plain Python versions of the same definitions."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from gridlens.llm import lexical_search, set_duplicates, token_alignment

SCHEMA = "doc_id bigint, text string, node string, score int, words string"  # the last three clash with inner names
TOKENIZERS = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = (os.path.join(TOKENIZERS, f) for f in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE))
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "One"), (None, "two words"), (None, "two  words"), (5, "É x é y\x0bz 日本語 🙂")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def prose(n, seed, words=3000):
    """Made-up text of ``n`` words."""
    r = random.Random(seed)
    return " ".join(f"w{int(words * r.random() ** 3)}" for _ in range(n))


# ---------------------------------------------------------------- search

def ranked(docs, queries, k):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    held = [(i, Counter(ws), len(ws)) for i, t in docs if (ws := split(t))]
    n_docs, total = len(held), sum(n for _, _, n in held)
    holders = Counter(w for _, c, _ in held for w in c)
    out = []
    for q, text in queries:
        found = []
        for i, c, n in held:
            m = 25 + 75 * n * n_docs // total
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in split(text) if w in c)
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        out += [(q, r, x[3], -x[0]) for r, x in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_chars", [1, 10**6])
def test_search_finds_the_best_documents(spark, block_chars):
    docs = ODD + [(10 + k, prose(5 + k % 90, k % 250, 400)) for k in range(500)]
    queries = [(1, prose(12, 3, 400)), (2, "one Two w1 w1"), (3, None), (4, ""), (5, "unknown"), (None, "w0 w1 w2"), (5, "日本語 É")]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    got = lexical_search.rank_documents(table(spark, docs).repartition(3), asked, k=7, block_chars=block_chars)
    assert rows_of(got) == ranked(docs, queries, 7)


# ---------------------------------------------------------------- near copies

def grouped(docs, words=5, least=85):
    sets, parent = [], list(range(len(docs)))
    for _, t in docs:
        ws = re.findall("[^\x20\x09-\x0d]+", (t or "").translate(LOWER))
        sets.append({tuple(ws[k : k + words]) for k in range(max(1, len(ws) - words + 1))} if ws else set())

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    ids = defaultdict(list)
    for k, (i, _) in enumerate(docs):
        ids[root(k)].append(i)
    first = {r: min((i for i in x if i is not None), default=None) for r, x in ids.items()}
    return sorted(((i, len(sets[k]), first[root(k)], i == first[root(k)]) for k, (i, _) in enumerate(docs)), key=str)


def test_minhash_groups_equal_all_comparisons(spark):
    r, base = random.Random(2), prose(120, 1).split()

    def edited(n):
        words = list(base)
        for _ in range(n):
            words[r.randrange(len(words))] = f"x{r.randrange(10**6)}"
        return " ".join(words)

    docs = ODD + [(8, "a b c d"), (9, " A b c d "), (10, "a b c d e")]
    # Copies of one text with up to eight changes: chains of links, and many pairs just short of one.
    docs += [(500 - k, edited(k % 9)) for k in range(250)] + [(600 + k, prose(80, k % 20)) for k in range(40)]
    got = rows_of(set_duplicates.near_copies(table(spark, docs).repartition(3)))
    assert got == grouped(docs)
    assert len({x[2] for x in got}) > 60


def test_signatures_estimate_the_overlap():
    import numpy as np

    r = np.random.default_rng(1)
    one = [r.integers(0, 2**63, 300).astype(np.uint64) for _ in range(100)]
    two = [np.concatenate([x[:200], r.integers(0, 2**63, 100).astype(np.uint64)]) for x in one]
    same = (set_duplicates.signatures(one, 128) == set_duplicates.signatures(two, 128)).mean()
    assert same == pytest.approx(0.5, abs=0.02)


# ---------------------------------------------------------------- tokenizers

def aligned(docs):
    first = Tokenizer.from_file(FIRST)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    alphabet = token_alignment.byte_level_alphabet()
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    counts, found = Counter(), []
    for i, text in docs:
        whole, tokens = (" " + (text or "")).encode(), []
        if text:
            tokens = [[(x, bytes(alphabet[c] for c in first.id_to_token(x))) for x in first.encode(" " + text, add_special_tokens=False).ids]]
            tokens.append([(x, piece(x)) for x in second.encode(text)])
        if not tokens or any(b"".join(b for _, b in ts) != whole for ts in tokens):
            found.append((i, 0, 0, [], ""))
            continue
        ends = [{} for _ in tokens]
        for e, ts in zip(ends, tokens):
            at = 0
            for x, b in ts:
                at += len(b)
                e[at] = x
        common = sorted(ends[0].keys() & ends[1].keys())
        links = [(ends[0][p], ends[1][p]) for p in common]
        spans = zip([0, *common], common)
        groups = ";".join("|".join(",".join(str(x) for p, x in e.items() if a < p <= b) for e in ends) for a, b in spans)
        counts.update(links)
        found.append((i, len(tokens[0]), len(tokens[1]), links, hashlib.sha256(groups.encode()).hexdigest()))
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return sorted(
        ((i, a, b, len(x), len(x), sum(counts[p] == top[p[1]] for p in x), sum(counts[p] for p in x), g) for i, a, b, x, g in found),
        key=str,
    )


def test_alignment_equals_a_direct_comparison(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "_CHUNK_CHARS", 300)
    # Strings that look like control tokens are made up for the test, to be read as plain text.
    docs = ODD + [(6, "▁ q"), (7, "<s> <|endoftext|> \x00\x01<0x41>"), (8, "It's  a\ntest, isn't it? " * 60), (9, "n" * 3000)]
    docs += [(20 + k, f"Some words {k % 5} and more of them.") for k in range(30)]
    got = token_alignment.align_tokenizers(table(spark, docs).repartition(3), FIRST, SECOND)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert rows_of(got.select(columns)) == aligned(docs)


# ---------------------------------------------------------------- whole jobs

def test_empty_tables_give_empty_results(spark):
    empty, items = table(spark, []), spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert lexical_search.rank_documents(empty, items).count() == 0
    assert lexical_search.rank_documents(table(spark, ODD), items.limit(0)).count() == 0
    assert set_duplicates.near_copies(empty).count() == 0
    assert token_alignment.align_tokenizers(empty, FIRST, SECOND).count() == 0


def test_pipeline_runs_on_odd_documents(spark, tmp_path):
    def article(seed):
        """Made-up words among common ones."""
        r = random.Random(seed)
        own = lambda: "".join(r.choice("abdegilmnorstu") for _ in range(r.randint(3, 8)))
        return "\n".join(" ".join(r.choice(["the", "of", "and", "to", "in", own(), own(), own()]) for _ in range(15)) + "." for _ in range(12))

    clean = [(10 + k, article(k)) for k in range(6)]
    leaked = prose(40, 99)
    mail = "someone@example.org"  # made up for the test
    docs = [(1, None), (2, ""), (3, "too short"), *clean, (30, clean[0][1]), (30, clean[0][1])]
    docs += [(40, article(40) + " " + leaked), (60, article(60) + f"\nWrite to {mail} today.")]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p["doc_id"] for p in pieces}
    assert kept == {10, 11, 12, 13, 14, 15, 60}
    assert all(len(p["ids"]) == 4 * p["length"] for p in pieces)


def test_registered_jobs_read_the_tables(spark, odd):
    found = lexical_search.benchmark_matches(spark, odd).collect()
    assert found and all(1 <= r["rank"] <= 10 and r["score"] > 0 for r in found)
    groups = set_duplicates.document_near_copies(spark, odd)
    assert groups.where("kept").count() == groups.select("component_id").distinct().count()
