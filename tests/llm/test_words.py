"""Spelling variants, collocations and toxicity on small texts made up here, against brute-force versions."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import collocations, toxicity, variants

SCHEMA = "doc_id long, text string, lang string, word string, n long, score double"


def frame(spark, rows):
    """Documents from (id, text, language), with more columns that bear names of results."""
    return spark.createDataFrame([(*row, "x", 1, 0.5) for row in rows], SCHEMA)


def folded(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Words one edit apart, in several scripts, of very different frequency; a missing id, repeated rows and a very long word."""
    rnd = random.Random(11)
    stems = ["Straße", "colour", "thither", "Éclair", "aaaaa", "aaaab", "banana", "Über"]
    found = []
    for doc_id in range(60):
        words = []
        for _ in range(rnd.randrange(80)):
            word = rnd.choice(stems[: rnd.randrange(1, 9)])
            if rnd.random() < 0.3:
                at = rnd.randrange(len(word))
                word = word[:at] + rnd.choice(["", "e", "ß", "a" + word[at]]) + word[at + 1 :]
            words.append(word)
        found.append((doc_id, rnd.choice([" ", "1", ", "]).join(words), rnd.choice(["en", "fr", None])))
    long_word = "abc" * 40_000
    return [*found, found[3], (60, None, "en"), (61, "", "en"), (None, "colour banana", None), (62, "日本 12 ÷×", "en"),
            (63, f"{long_word} {long_word}x {long_word}y {long_word} {long_word}x {long_word}y", "en"), (64, f"{long_word} {long_word}x {long_word}y", "en")]


def edits(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` of ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def brute_variants(rows):
    counts = Counter()
    for doc_id, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = folded(word)
            checksum = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if checksum % 97 == 0:
                at = checksum % len(word)
                word = word[:at] + word[at + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if edits(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_equal_all_pairs(spark, rows, monkeypatch):
    want = brute_variants(rows)
    assert sum(form is not None for _, form, *_ in want) > 10
    assert len({root for _, _, root, *_ in want}) > 3
    counted = variants.word_counts(frame(spark, rows))
    found = variants.spelling_variants(counted).collect()
    assert len(found) == len(want)
    assert set(map(tuple, found)) == want
    # Groups in parts and words in many small blocks give the same pairs, each once.
    monkeypatch.setattr(variants, "PART_WORDS", 3)
    pairs = Counter((r["word"], r["near"]) for r in variants.near_words(counted).collect())
    words = [w for w, *_ in want]
    assert pairs == Counter((a, b) for a in words for b in words if edits(a, b))


def test_blocks_of_any_size_compare_alike(monkeypatch):
    rnd = random.Random(2)
    words = sorted({"".join(rnd.choice("ab") for _ in range(6)) for _ in range(50)})
    rows = pa.RecordBatch.from_pydict({
        "size": [6] * len(words), "before": [0] * len(words), "rest": ["-"] * len(words), "low": [0] * len(words),
        "high": [0] * len(words), "part": [0] * len(words), "word": words, "n": [1] * len(words)})
    want = Counter((a, b) for a in words for b in words if edits(a, b))
    for size in (1, 7, 128):
        monkeypatch.setattr(variants, "BLOCK_WORDS", size)
        got = Counter()
        for batch in variants.compare([rows.slice(0, 11), rows.slice(11)]):
            got.update(zip(batch.column("word").to_pylist(), batch.column("near").to_pylist(), strict=True))
        assert got == want


def test_no_words_have_no_variants(spark):
    assert variants.spelling_variants(variants.word_counts(frame(spark, []))).count() == 0
    assert variants.spelling_variants(variants.word_counts(frame(spark, [(1, None, "en"), (2, "a b", None)]))).count() == 0


def brute_collocations(rows, least, top):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", folded(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    found = set()
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + size] for p, a in phrases.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if a >= phrases[p[i : i + size]]}
        scored = []
        for phrase in phrases.keys() - inside:
            a, n = phrases[phrase], totals[lang]
            score, cut = min((1000 * a * n // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]], n))
        found |= {(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:top], 1)}
    return found


def test_collocations_equal_counting_all_phrases(spark):
    rnd = random.Random(7)
    units = ["New York", "of the", "the", "of", "é\xa0è", "x x x", "in spite of the", "a b c d e f", "."]
    rows = [(i, rnd.choice([" ", "  ", "\t", "\n"]).join(rnd.choices(units, k=rnd.randrange(60))), rnd.choice(["en", "fr", None])) for i in range(50)]
    rows += [rows[0], (None, None, None), (51, "", "de"), (52, "word " * 30_000, "de"), (53, "\x00 \x00 y" * 9, "en")]
    for least, top in ((8, 2000), (20, 5)):
        got = collocations.collocations(frame(spark, rows), least, top).collect()
        want = brute_collocations(rows, least, top)
        assert len(got) == len(want) > 9
        assert set(map(tuple, got)) == want
    assert collocations.collocations(frame(spark, [])).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    """Made-up counts whose products have up to 31 digits."""
    words = spark.createDataFrame([("en", "p", 10**13 + 7), ("en", "q", 10**12 + 1), ("en", "z", 10**14)], "lang string, phrase string, n long")
    phrases = spark.createDataFrame([("en", "p q", 10**12 - 3)], "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "word_counts", lambda texts: words)
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: phrases)
    row = collocations.collocations(frame(spark, [])).first()
    n = 10**13 + 7 + 10**12 + 1 + 10**14
    assert row["score"] == 1000 * (10**12 - 3) * n // ((10**13 + 7) * (10**12 + 1))


def test_toxic_texts_are_told_apart_by_held_out_labels(spark):
    """Made-up mild insults stand for toxic words here."""
    rnd = random.Random(4)
    syllables = ["ka", "lo", "mi", "ter", "un", "so", "ve", "ri"]
    insults = ["nincompoop", "blockhead", "scallywag"]

    def text(toxic):
        words = ["".join(rnd.choices(syllables, k=rnd.randrange(1, 4))) for _ in range(rnd.randrange(30, 90))]
        for _ in range(6 * toxic):
            words[rnd.randrange(len(words))] = rnd.choice(insults)
        return " ".join(words)

    toxic = [i % 3 == 0 for i in range(400)]
    docs = [(i, text(t), "en") for i, t in enumerate(toxic)]
    odd = [(None, None, None), (400, "", "en"), (401, "x" * 1_000_000, "en"), (401, " " * 10_000, "en"), docs[0]]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 300] + [(0, 1), (5, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(frame(spark, docs), labels)
    got = toxicity.score(frame(spark, docs + odd), model).select("document.doc_id", "document.score", F.col("score").alias("own"), "predicted").collect()
    assert len(got) == len(docs) + len(odd)
    assert all(0 <= r["own"] <= 1 and r["predicted"] == (r["own"] >= 0.5) and r["score"] == 0.5 for r in got)
    held = [(r["predicted"], toxic[r["doc_id"]]) for r in got if r["doc_id"] is not None and 300 <= r["doc_id"] < 400]
    assert sum(p == t for p, t in held) >= 97
    assert toxicity.score(frame(spark, []), model).count() == 0


def test_labels_of_one_kind_or_none_still_give_scores(spark):
    docs = frame(spark, [(1, "some words", "en"), (2, None, "en")])
    for marks, score in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)):
        model = toxicity.fit(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
        assert [round(r["score"], 2) for r in toxicity.score(docs, model).collect()] == [score] * 2
