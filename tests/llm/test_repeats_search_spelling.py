"""Repeated passages, ranked search and spelling variants against plain versions, over texts made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from shoplens.llm import repeats, search, spelling
from shoplens.llm.common import words_of

#: Extra columns are named like the operators' own.
SCHEMA = "doc_id bigint, text string, `key` string, n string, word string, start string, size string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "k", "n", "w", "s", "z") for r in rows], SCHEMA)


def made_up(seed, n=60, letters="ab"):
    """Texts that share passages, with null, empty, blank, very long and repeated ones, and a row without id."""
    rng = random.Random(seed)

    def prose(k):
        return [rng.choice(letters) + rng.choice(letters + "é") for _ in range(k)]

    shared = [prose(rng.randrange(5, 40)) for _ in range(4)]
    texts = [" ".join(prose(rng.randrange(15)) + rng.choice(shared) + prose(rng.randrange(15))) for _ in range(n)]
    rows = list(enumerate(texts, 10))
    return rows + [(1, None), (2, ""), (3, " \t\n "), (4, "\v" + " ".join(prose(5_000)) + "\n"), (5, texts[0]), (5, texts[0]),
                   (6, "aa " * 300), (7, "aa " * 200), (None, texts[1]), (8, "x" * 100_000 + " " + texts[2])]


def plain_repeats(rows, span):
    first = {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        for i in range(len(words) - span + 1):
            first.setdefault(tuple(words[i:i + span]), doc_id)
    out = []
    for doc_id, text in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - span + 1 if doc_id is not None else 0):
            if first[tuple(words[i:i + span])] < doc_id:
                gone.update(range(i, i + span))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return Counter(out)


@pytest.mark.parametrize("seed, span", [(1, 3), (2, 8), (3, 20), (4, 50)])
def test_repeats_equal_a_plain_search(spark, seed, span):
    rows = made_up(seed)
    got = Counter(map(tuple, repeats.without_repeats(table(spark, rows), span).collect()))
    assert got == plain_repeats(rows, span)


def test_different_texts_under_one_id_keep_their_own_words(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage), (2, f"new {passage}"), (2, f"{passage} other words"), (3, "short")]
    got = {r.kept for r in repeats.without_repeats(table(spark, rows)).collect()}
    assert got == {passage, "new", "other words", "short"}


def plain_ranks(docs, items, k=10):
    terms = [(doc_id, Counter(words_of((text or "").encode()))) for doc_id, text in docs]
    terms = [(doc_id, found) for doc_id, found in terms if found]
    total, holding = sum(f.total() for _, f in terms), Counter(t for _, f in terms for t in f)
    out = []
    for item, text in {i for i in items if i[1] is not None}:
        scores = []
        for doc_id, found in terms:
            m = 100 - 75 + 75 * found.total() * len(terms) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * found[t] // (1000 * found[t] + 8 * m))
                        for t, n in Counter(words_of(text.encode())).items() if t in found)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        best = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k]
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return Counter(out)


def test_ranks_equal_plain_scores_with_ties_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "READ_FIRST", 2)
    docs = made_up(7, 150, "abc") + [(500 + i, "same text here") for i in range(30)]
    items = [(1, "aa ab ba cé"), (2, "Same, TEXT same"), (3, "nowhere"), (4, None), (5, ""), (None, "bb cc aa"), (2, "Same, TEXT same"),
             (6, " ".join(t or "" for _, t in docs[:5]))]
    queries = spark.createDataFrame(items, "item_id int, text string")
    assert Counter(map(tuple, search.ranked_documents(table(spark, docs), queries).collect())) == plain_ranks(docs, items)
    in_parts = search.ranked_documents(table(spark, docs), queries, sent_at_once=200)
    assert Counter(map(tuple, in_parts.collect())) == plain_ranks(docs, items)


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_forms(n):
    letters = set("".join(n))
    near = {w: edits(w, letters) & set(n) for w in n}
    best = {w: min(found, key=lambda v: (-n[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("cell, leaf", [(2_000, 32), (20, 4)])
def test_forms_equal_a_plain_search(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    rng = random.Random(3)
    n = {"".join(rng.choice("abé") for _ in range(rng.choice([6, 6, 7, 8]))): rng.choice([5, 9, 30, 200, 2_000]) for _ in range(400)}
    n["z" * 500] = 7
    got = spelling.spelling_forms(spark.createDataFrame(list(n.items()), "word string, n bigint")).collect()
    assert len(got) == len(n) and set(map(tuple, got)) == plain_forms(n)


def test_word_counts_read_whole_texts(spark):
    text = "Greenhouse gardens GARDEN É×tage_stone 12river " * 40
    rows = [(i, text) for i in range(300)] + [(None, text), (1, None), (2, "")]
    want = Counter()
    for doc_id, words in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", words or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            want[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    got = {r.word: r.n for r in spelling.word_counts(table(spark, rows)).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    assert len(got) > 3


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [(1, "a")]).where("false")
    assert repeats.without_repeats(none).collect() == []
    queries = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert search.ranked_documents(none, queries).collect() == []
    assert search.ranked_documents(table(spark, [(1, "a")]), queries.where("false")).collect() == []
    assert spelling.spelling_forms(spelling.word_counts(none)).collect() == []
