"""Benchmark passages, spelling variants and ranked search against brute force on small tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import contamination, ranked_search, spelling_variants

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def terms(text):
    return TERM.findall(lower(text))


def marked(text, windows):
    """Words of ``text`` inside a window of an item, and the items, by trying every place."""
    words, hit, items = terms(text), set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            found = windows.get(tuple(words[i:i + size]))
            if found is not None:
                hit.update(range(i, i + size))
                items |= found
    return len(words), len(hit), items


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(4)
    write = lambda n: " ".join(rng.choice(["the", "of", "Éa", "b2", "tree", "a"]) for _ in range(n))
    items = [(i, write(rng.choice([3, 7, 10, 11, 25]))) for i in range(40)]
    items += [(50, "One Word"), (50, "single"), (51, None), (52, " .,"), (None, write(12)), (7, items[3][1])]
    docs = [(i, write(rng.randrange(60))) for i in range(60)]
    docs += [(100 + i, f"{write(9)} {text.upper() if i % 2 else text},. {write(4)}")
             for i, (_, text) in enumerate(items) if text]
    docs += [(200, "a " * 400), (201, None), (202, ""), (203, "ɑ single É"), (None, items[0][1]), (100, "dup")]
    return docs + docs[60:64], items


def test_contaminated_words_equal_brute_force(spark, passages):
    docs, items = passages
    windows = {}
    for item_id, text in items:
        words = terms(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).update(
                {str(item_id)} if item_id is not None else ())
    want = []
    for doc_id, text in docs:
        n, hit, found = marked(text, windows)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((doc_id, n, hit, len(found), digest, hit > 0))
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("span", F.lit("x"))
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("window", F.lit(1))
    found = contamination.contaminated_documents(table, bench)
    assert Counter(map(tuple, found.collect())) == Counter(want)
    assert 40 < sum(w[5] for w in want) < len(want)


def test_contamination_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r[:4] for r in contamination.contaminated_documents(docs, none).collect()] == [(1, 3, 0, 0)]
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contamination.contaminated_documents(docs.limit(0), items).count() == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


@pytest.mark.parametrize("group", [24, 2])
def test_near_words_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(spelling_variants, "PAIRED_GROUP", group)
    rng = random.Random(group)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(260)}
    words |= {"z" * 5000, "z" * 4999, "z" * 2500 + "y" + "z" * 2499}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = [(r.a, r.b) for r in spelling_variants.near_words(table).collect()]
    ordered = sorted(words)
    want = {(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:] if one_edit(a, b)}
    assert len(found) == len(set(found)) and {tuple(sorted(p)) for p in found} == want


def test_forms_and_roots_follow_frequent_spellings(spark):
    rows = [("colours", 2000), ("colors", 150), ("color", 10), ("colo", 1), ("colon", 100), ("colours", 1),
            (None, 5), ("alone", 3), ("zero", 0)]
    table = spark.createDataFrame(rows, "word string, n long").withColumn("form", F.lit(0))
    found = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(table).collect()}
    assert found == {
        "colours": (None, "colours", 2001, 1, None), "colors": ("colours", "colours", 150, 2, 2001),
        "color": ("colors", "colours", 10, 3, 150), "colo": ("colon", "colon", 1, 2, 100),
        "colon": (None, "colon", 100, 2, None), "alone": (None, "alone", 3, 0, None)}
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0


def test_counted_words(spark):
    docs = spark.createDataFrame([("Straße, STRASSE ébloui-Ébloui",), ("strasse\nébloui日本",), (None,), ("",)],
                                 "text string")
    counted = spelling_variants.count_words(docs, min_length=6, min_count=2)
    assert {tuple(r) for r in counted.collect()} == {("strasse", 2), ("ébloui", 2)}


@pytest.mark.parametrize("postings", [4_000_000, 300])
def test_ranked_documents_equal_exhaustive_scores(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    rng = random.Random(9)
    vocabulary = [f"w{int(200 * rng.random() ** 3)}" for _ in range(900)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 80)))) for i in range(700)]
    docs += [(i + 700, docs[i][1]) for i in range(60)] + [(900, None), (901, " . "), (None, docs[5][1])]
    items = [(i, " ".join(rng.choices(vocabulary, k=12)).upper()) for i in range(25)]
    items += [(30, None), (31, "unknown"), (32, "")]
    counts = [(i, Counter(terms(text))) for i, text in docs]
    lengths = [n for _, c in counts if (n := sum(c.values()))]
    n_docs, total = len(lengths), sum(lengths)
    holding = Counter(t for _, c in counts for t in c)
    want = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        want += [(item_id, rank, doc_id, -score)
                 for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:20], 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit(1))
    found = ranked_search.ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter(want)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_search.ranked_documents(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
