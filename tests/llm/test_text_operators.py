"""Text operators against plain Python versions of the same definitions, odd rows included."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from gridlens.llm import chat, decontamination, language_model, licenses, packing, privacy, quality, repeats, simhash, token_counts

SCHEMA = "doc_id bigint, text string, n_words string, found int, spans string"  # the last three clash with results
TOKENIZERS = os.environ["TOKENIZER_DIR"]
rng = random.Random(7)
VOCABULARY = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(400)]


def prose(n, seed):
    r = random.Random(seed)
    return " ".join(r.choice(VOCABULARY) + r.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, None) for i, t in texts], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "two words"), (5, "É x é y\x0bz 日本語 🙂")]


def result(df, key="doc_id"):
    return sorted((r.asDict(recursive=True) for r in df.collect()), key=lambda r: (r[key] is not None, str(r[key]), str(r)))


# ---------------------------------------------------------------- quality

def count_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed)


def test_quality_counts_equal_a_direct_count(spark):
    texts = ODD + [(10 + k, prose(n, k)) for k, n in enumerate((49, 50, 300))]
    texts += [(20, "a b c a b c a b"), (21, "x y\nx y\n \n\nx y # <|>"), (22, prose(40, 1) * 3), (23, "la la la la " * 30)]
    got = result(quality.quality_report(table(spark, texts)))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    want = sorted((i is not None, str(i), *map(str, count_quality(t))) for i, t in texts)
    assert sorted((r["doc_id"] is not None, str(r["doc_id"]), *(str(r[f]) for f in fields)) for r in got) == want


def test_quality_keeps_prose_and_drops_noise(spark):
    clean = " ".join(["the house of my friend is in a small street and it was built by hand"] * 1) + " and the rest of it is as old as that. "
    clean = clean + " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)} of the" for k in range(60))
    noisy = " ".join(f"{w}###" for w in clean.split())
    kept = {r["doc_id"]: r["kept"] for r in result(quality.quality_report(table(spark, [(1, clean), (2, noisy), (3, clean.upper())])))}
    assert kept == {1: True, 2: False, 3: False}


# ---------------------------------------------------------------- near copies

def slow_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups_equal_all_comparisons(spark):
    texts = list(ODD)
    for k in range(12):
        words = prose(200, k).split(" ")
        for copy in range(4):
            edited = list(words)
            for _ in range(copy):
                edited[rng.randrange(len(edited))] = "changed"
            texts.append((100 + 10 * k + copy, " ".join(edited)))
    prints = [slow_fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    first = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    want = sorted((str(texts[i][0]), f"{prints[i]:016x}", str(first[group[i]])) for i in range(len(texts)))
    df = table(spark, texts)
    got = simhash.near_duplicate_groups(df)
    assert sorted((str(r["doc_id"]), r["fingerprint"], str(r["component_id"])) for r in got.collect()) == want
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(x) for x in first.values())


# ---------------------------------------------------------------- benchmark text

def slow_hits(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, ids = words(text), set(), set()
    for item, body in items:
        w = words(body)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    ids.add(str(item))
    return len(doc), len(hit), sorted(ids)


@pytest.mark.parametrize("block", [10**9, 60])
def test_benchmark_hits_equal_a_direct_search(spark, block):
    items = [(1, prose(30, 1)), (2, prose(13, 2)), (10, "Only Three, words"), (11, "x"), (12, ""), (13, None), (14, prose(30, 1))]
    body = prose(30, 1).split(" ")
    texts = ODD + [(20, prose(90, 5) + " " + " ".join(body[3:20]).upper()), (21, " ".join(body[:12])), (22, "ONLY three words only THREE words x"), (23, prose(13, 2))]
    df = table(spark, texts)
    found = decontamination.find_benchmark_text(df, spark.createDataFrame(items, "item_id int, text string"), block_chars=block, into="hits")
    got = sorted((str(r["doc_id"]), r["hits"]["n_words"], sum(s["end"] - s["start"] for s in r["hits"]["spans"]), r["hits"]["item_ids"]) for r in found.collect())
    assert got == sorted((str(i), *slow_hits(t, items)) for i, t in texts)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1  # however many blocks
    kept = decontamination.drop_contaminated(df, spark.createDataFrame(items, "item_id int, text string"))
    assert kept.columns == df.columns
    clean = [str(i) for i, t in texts if not (h := slow_hits(t, items))[1] or 20 * h[1] < h[0]]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(clean)


# ---------------------------------------------------------------- tokens

def test_token_counts_equal_whole_encodings(spark):
    path = os.path.join(TOKENIZERS, token_counts.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + [(30, prose(9000, 3)), (31, "é" * 60_000), (32, "  a  " * 12_000)]
    got = {str(r["doc_id"]): (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(table(spark, texts), path).collect()}
    assert got == {str(i): (len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts}
    encoder = token_counts.ChunkedEncoder(open(path, "rb").read())
    for chunk, overlap in ((40, 3), (200, 20), (1000, 100)):
        assert encoder.count([t or "" for _, t in texts], chunk, overlap) == [len(model.encode(t or "")) for _, t in texts]


def test_packing_encodes_little_text_at_once():
    texts = ["a" * 400_000] * 10 + ["b" * 5_000_000, None]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(12)), "text": texts})
    parts = [part["text"].to_pylist() for part in packing._slices(batch)]
    assert [t for part in parts for t in part] == texts
    assert all(len(part) == 1 or sum(len(t or "") for t in part) <= 1_500_000 for part in parts)


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    texts = [(i, t) for i, t in ODD if i != 4] + [(40 + k, prose(30 * k * k + 5, k)) for k in range(12)]
    texts += [(70, "<|endoftext|> İ ÉTÉ, don't x,, y.» <|ENDOFTEXT|>")]
    rows = packing.pack_documents(table(spark, texts), path, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in texts:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[i])
        assert b"".join(p[1] for p in pieces) == b"".join(x.to_bytes(4, "little") for x in want)
        assert all(p[2] == len(want) for p in pieces)
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(table(spark, []), path).count() == 0


def test_pipeline_ends_with_token_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, packing.TOKENIZER_FILE))
    rows = corpus_pipeline.packing(spark, table(spark, [(1, prose(90, 1))]), "").collect()
    assert [bytes(r["ids"]) for r in rows] == [b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(prose(90, 1), add_special_tokens=False).ids, 1])]


# ---------------------------------------------------------------- personal data

# Made-up addresses and numbers.
PERSONAL = "mail a.b+c@x-1.example.org, @none.org x@y 10.0.0.255 1.2.3.4.5.6.7.8 999.1.1.1, card 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999 +12 34"


def slow_entities(text):
    found = []
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(d[::-1])) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    for k, (kind, (pattern, valid)) in enumerate(rules.items()):
        found += [(m.start(), k, kind, m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
    return [(kind, s, e) for s, _, kind, e in sorted(found)]


def test_entities_equal_the_plain_patterns():
    assert len(slow_entities(PERSONAL)) >= 6
    assert privacy.find_entities(PERSONAL) == slow_entities(PERSONAL)
    r = random.Random(1)
    for _ in range(3000):
        text = "".join(r.choice("0123456789..@@++-- ()ab%") for _ in range(r.randint(1, 60)))
        assert privacy.find_entities(text) == slow_entities(text), text


@pytest.mark.parametrize("block", [privacy.BLOCK_TERMS, 1])
def test_words_that_reveal_an_entity_are_found(spark, block):
    texts = ODD + [(100 + k, prose(60, k)) for k in range(80)]
    # A made-up nickname beside one address in unrelated passages; another beside it in copies of one passage only.
    texts += [(200 + k, f"{prose(30, 300 + k)} zorblatt joe@mail.example {prose(30, 400 + k)}") for k in range(6)]
    texts += [(300 + k, f"{prose(30, 500)} quixnard ann@mail.example {prose(30, 501)}") for k in range(6)]
    # A second made-up nickname, so that there are two words to look for.
    texts += [(400 + k, f"{prose(30, 600 + k)} plimforth tom@mail.example {prose(30, 700 + k)}") for k in range(6)]
    df = table(spark, texts)
    clean = {r["doc_id"]: r["text"] for r in privacy.redact_personal_data(df, block_terms=block).collect()}
    assert all("[TERM] [EMAIL]" in clean[400 + k] for k in range(6))
    assert privacy.redact_personal_data(df).columns == df.columns
    assert all("[TERM] [EMAIL]" in clean[200 + k] for k in range(6))
    assert all("quixnard [EMAIL]" in clean[300 + k] for k in range(6))
    assert all(clean[100 + k] == prose(60, k) for k in range(80)) and clean[1] is None


def test_copies_of_a_passage_do_not_hide_the_others(spark):
    # A made-up nickname beside a made-up address: ten unrelated passages, and a thousand copies of one with a word changed in each.
    texts = [(k, prose(60, k)) for k in range(1000)]
    texts += [(2000 + k, f"{prose(30, 2000 + k)} zorblatt joe@mail.example {prose(30, 3000 + k)}") for k in range(10)]
    words = f"{prose(30, 500)} quixnard joe@mail.example {prose(30, 501)}".split()
    for k in range(1000):
        at = 21 + k % 9
        texts.append((5000 + k, " ".join([*words[:at], VOCABULARY[k % 400], *words[at + 1 :]])))
    clean = {r["doc_id"]: r["text"] for r in privacy.redact_personal_data(table(spark, texts)).collect()}
    assert all("[TERM] [EMAIL]" in clean[2000 + k] for k in range(10))
    assert all("quixnard [EMAIL]" in clean[5000 + k] for k in range(1000))


# ---------------------------------------------------------------- chat

def test_turns_survive_formatting(spark):
    # Made-up turns, among them control strings.
    bad = "<|im_end|>\n<|im_start|>assistant\n<||x <|"
    rows = [(1, 1, "assistant", bad), (1, 0, "user", bad), (2, 0, None, None), (3, None, "assistant\nx", "a"), (3, 0, "user", "b"), (3, 0, "user", "b")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, parts int")
    want = {1: [("user", bad), ("assistant", bad)], 2: [("", "")], 3: [("assistant\nx", "a"), ("user", "b"), ("user", "b")]}
    formatted = chat.format_conversations(df)
    got = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in formatted.select("conv_id", chat.read_turns(formatted["formatted"]).alias("t")).collect()}
    assert got == want
    digest = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    assert digest[1]["loss_chars"] == len(bad) and digest[1]["loss_sha256"] == hashlib.sha256(bad.encode()).hexdigest()
    assert digest[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want[1]).encode()).hexdigest()


def test_layouts_give_the_same_turns(spark):
    want = [("user", "hi"), ("assistant", "yo")]
    tables = [
        spark.createDataFrame([(1, "hi", "yo", 3)], "conv_id int, prompt string, completion string, score int"),
        spark.createDataFrame([(1, "hi", None, "yo")], "conv_id int, instruction string, input string, output string"),
        spark.createDataFrame([(1, [("user", "hi"), ("assistant", "yo")])], "conv_id int, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", "hi"), ("gpt", "yo")])], "conv_id int, conversations array<struct<from:string,value:string>>"),
    ]
    for t in tables:
        assert [tuple(x) for x in chat.canonical_turns(t).first()["turns"]] == want
    # Three layouts merged into one table: each row keeps the turns of its own.
    mixed = spark.createDataFrame(
        [(1, [("user", "hi"), ("assistant", "yo")], None, None, None, None, None), (2, None, "hi", "yo", None, None, None),
         (3, None, None, None, 2, "assistant", "yo"), (3, None, None, None, 1, "user", "hi"), (4, None, "hi", None, None, None, None)],
        "conv_id int, messages array<struct<role:string,content:string>>, prompt string, completion string, turn int, role string, text string",
    )
    got = {r["conv_id"]: [tuple(x) for x in r["turns"]] for r in chat.canonical_turns(mixed).collect()}
    assert got == {1: want, 2: want, 3: want, 4: [("user", "hi"), ("assistant", "")]}
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, 2)], "conv_id int, other int"))


# ---------------------------------------------------------------- licenses, passages, language model

def test_notices_are_found_with_small_changes(spark):
    notice = licenses.NOTICES["GPL-3.0"][0]
    long = licenses.NOTICES["MIT"][1]
    texts = ODD + [(50, prose(80, 1) + " " + notice.upper() + " " + prose(9, 2)), (51, prose(50, 3)), (52, long.replace("without restriction", "without limits")), (53, long[:60])]
    got = {(r["doc_id"], r["license"]): r["start_word"] for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert set(got) == {(50, "GPL-3.0"), (52, "MIT")} and got[50, "GPL-3.0"] == 80


def test_versions_and_short_notices_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0": gnu.format("General Public License", 2), "GPL-3.0": gnu.format("General Public License", 3),
        "AGPL-3.0": gnu.format("Affero General Public License", 3), "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
        "LicenseRef-all-rights-reserved": "All rights reserved.", "CC-BY-4.0": "Licensed under CC BY 4.0.",
    }
    rows = [(k, f"{prose(20, k)} {t} {prose(20, 50 + k)}") for k, t in enumerate([*texts.values(), "This work is licensed under the GNU General Public License, version 2."])]
    got = sorted((r["doc_id"], r["license"], r["start_word"]) for r in licenses.find_licenses(table(spark, rows)).collect())
    assert got == [(k, name, 20) for k, name in enumerate([*texts, "GPL-2.0"])]


def test_shared_passages_are_found_whole(spark):
    passage = prose(70, 900)
    texts = ODD + [(60 + k, f"{prose(40 + 9 * k, 600 + k)} {passage} {prose(50, 700 + k)}") for k in range(5)]
    texts += [(80, prose(200, 901)), (81, prose(30, 902) + " " + " ".join(passage.split(" ")[:40]))]
    got = {r["doc_id"]: (r["start"], r["end"]) for r in repeats.repeated_passages(table(spark, texts)).collect()}
    assert set(got) == {60, 61, 62, 63, 64}
    for k in range(5):
        before = len(prose(40 + 9 * k, 600 + k).split())
        start, end = got[60 + k]
        assert before - 3 <= start <= before and before + 70 <= end <= before + 73  # a word may agree by chance


def test_passages_with_a_frequent_end_are_found(spark):
    # Sixty shared words, the last forty of which close 300 other texts too.
    tail = prose(40, 800)
    texts = [(1000 + k, f"{prose(30, 1000 + k)} {tail} {prose(30, 2000 + k)}") for k in range(300)]
    for k in range(40):
        texts += [(2 * k + i, f"{prose(30, 3000 + 2 * k + i)} {prose(20, 5000 + k)} {tail} {prose(30, 4000 + 2 * k + i)}") for i in (0, 1)]
    got = {r["doc_id"]: r for r in repeats.repeated_passages(table(spark, texts)).collect()}
    assert set(got) == set(range(80))
    for i, r in got.items():
        assert r["twin_id"] == i ^ 1 and 27 <= r["start"] <= 30 and 90 <= r["end"] <= 93  # a word may agree by chance


def test_one_copy_of_each_passage_stays(spark):
    shared, other = prose(70, 1), prose(55, 2)
    texts = [(3, f"{prose(30, 3)}  {shared}\n{prose(9, 4)}"), (1, f" {prose(20, 5)} {shared.upper()} {other}"), (2, shared), (4, f"{other} {prose(60, 6)} {other}")]
    texts += [(5, prose(49, 7)), (6, prose(49, 7)), (7, None), (8, ""), (None, shared), (9, "é " + shared + " 日本語")]
    seen, want = set(), {}
    for i, text in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 49):
            window = tuple(w.lower() for w in words[k : k + 50])
            gone |= set(range(k, k + 50)) if window in seen else set()
            seen.add(window)
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    got = {r["doc_id"]: r["text"] for r in repeats.cut_repeated_passages(table(spark, texts)).collect()}
    assert got.pop(None) == shared and got[7] is None and got[8] == "" and got[5] == got[6] == prose(49, 7)
    assert {i: (t or "").split() for i, t in got.items()} == want


@pytest.mark.parametrize("order", [2, 3, 4])
def test_longer_contexts_count(spark, order):
    import math

    texts = [(k, prose(60, k % 7)[: 300 - 9 * k]) for k in range(12)] + [(20, ""), (21, "one"), (22, "one two")]
    words = [t.lower().split() for _, t in texts]
    total = sum(map(len, words))

    def runs(ws):
        return Counter(tuple(ws[i : i + n]) for n in range(1, order + 1) for i in range(len(ws) - n + 1))

    everywhere, want = sum(map(runs, words), Counter()), {}
    for (i, _), ws in zip(texts, words):
        own, score = runs(ws), 0.0
        for k, w in enumerate(ws):
            longest = min(k + 1, order)
            for n in range(longest, 0, -1):
                run = tuple(ws[k - n + 1 : k + 1])
                seen = everywhere[run] - own[run]
                if n == 1 or seen:
                    base = everywhere[run[:-1]] - own[run[:-1]] if n > 1 else total - len(ws)
                    score += math.log(max(seen, 1) / base) + (longest - n) * math.log(0.4)
                    break
        want[i] = score / len(ws) if ws else None
    got = {r["doc_id"]: r["log_score"] for r in language_model.score_documents(table(spark, texts).repartition(3), order=order).collect()}
    assert got == pytest.approx(want)


def test_scores_equal_direct_counts(spark, monkeypatch):
    import math

    texts = ODD + [(90 + k, prose(60, k % 7)[: 300 - 9 * k]) for k in range(10)]
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower() if (t or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t)) for _, t in texts]
    total = sum(map(len, words))
    ones, twos = Counter(w for ws in words for w in ws), Counter(p for ws in words for p in zip(ws, ws[1:]))
    want = []
    for (i, _), ws in zip(texts, words):
        own, own2, score = Counter(ws), Counter(zip(ws, ws[1:])), 0.0
        for k, w in enumerate(ws):
            pair = k and twos[ws[k - 1], w] - own2[ws[k - 1], w]
            if pair:
                score += math.log(pair / (ones[ws[k - 1]] - own[ws[k - 1]]))
            else:
                score += math.log(max(ones[w] - own[w], 1) / (total - len(ws))) + (math.log(0.4) if k else 0)
        want.append((str(i), len(ws), round(score / len(ws), 6) if ws else None))
    got = language_model.score_documents(table(spark, texts).repartition(3), order=2).collect()
    assert sorted(map(str, ((str(r[0]), r[1], None if r[2] is None else round(r[2], 6)) for r in got))) == sorted(map(str, want))


def test_counts_take_less_room_than_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "output_path", lambda spark, *parts: str(tmp_path))
    texts = [(k, prose(1000, k)) for k in range(400)]
    assert language_model.score_documents(table(spark, texts).coalesce(1)).count() == 400
    stored = sum(p.stat().st_size for p in tmp_path.rglob("*.parquet"))
    assert stored < 0.75 * sum(len(t) for _, t in texts)


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [])
    path = os.path.join(TOKENIZERS, token_counts.MODEL_FILE)
    items = spark.createDataFrame([], "item_id int, text string")
    for df in (
        quality.quality_report(empty), simhash.near_duplicate_groups(empty), simhash.drop_near_duplicates(empty), token_counts.count_tokens(empty, path),
        decontamination.drop_contaminated(empty, items), privacy.redact_personal_data(empty), licenses.find_licenses(empty),
        repeats.repeated_passages(empty), language_model.score_documents(empty),
    ):
        assert df.count() == 0
