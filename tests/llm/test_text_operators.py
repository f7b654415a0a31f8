"""Tokens, toxicity, licences, page text and nearest neighbours."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.llm import licences, neighbours, tokens, toxicity, webpages
from shoplens.llm.licence_texts import NAMES

# --- tokens -----------------------------------------------------------------------------------

PIECES = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "bb", "▁ab", "c", "abc", "bc", "é", "▁é", "aa", "aaa"]


@pytest.fixture(scope="module")
def exact():
    """The same small made-up vocabulary in the tokenizer library and in the counter; many scores are equal."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [(p, -float(1 + i % 4)) for i, p in enumerate(PIECES)]
    in_bytes = [(f"<0x{b:02X}>", -50.0) for b in range(256)]
    whole = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *in_bytes], unk_id=0, byte_fallback=True))
    whole.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    counter = tokens.PieceCounts(vocabulary)
    counter.unknown = -50.0 - tokens.UNKNOWN_PENALTY  # the library's lowest score is that of its byte pieces
    return whole, counter


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="aabbcé zß\n", max_size=40))
def test_counts_equal_the_tokenizer_library(exact, text):
    whole, counter = exact
    assert counter.tokens(text) == len(whole.encode(text).ids)


def test_token_counts_of_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE)
    docs = spark.createDataFrame([(0, None), (1, ""), (2, " \n"), (3, "the"), (4, "the the"), (5, "x" * 100_000)], "doc_id int, text string")
    found = {r.doc_id: r.n for r in docs.select("doc_id", tokens.token_count(F.col("text"), tokens.read_vocabulary(path), spark).alias("n")).collect()}
    assert [found[i] for i in range(5)] == [0, 0, 0, 1, 2] and found[5] > 1000


# --- toxicity ---------------------------------------------------------------------------------


def test_severity_grows_with_the_grade():
    """Four grades of made-up texts: the graver, the more made-up insults."""
    rng = random.Random(1)
    harmless, insults = [f"word{i}" for i in range(300)], [f"zork{i}" for i in range(8)]

    def text(grade):
        return " ".join(rng.choices(harmless, k=40) + rng.sample(insults, 2 * grade)).encode()

    grades = np.array([i % 4 for i in range(800)])
    model = toxicity.Severity([toxicity.features(text(g)) for g in grades], grades)
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 3
    expected = np.array([[model.chances(text(g)).sum() for _ in range(50)] for g in range(4)])
    assert (np.abs(expected.mean(axis=1) - np.arange(4)) < 0.5).all()


def test_toxic_documents_are_found_and_clean_ones_left_alone(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    model = toxicity.learn(docs, labels.where("doc_id % 2 = 0"))
    judged = (docs.join(labels.where("doc_id % 2 = 1"), "doc_id")
              .select("grade", toxicity.graded(F.col("text"), model, spark)["toxic"].alias("p")).toPandas())
    flagged = judged["p"] >= 0.5
    assert (flagged & (judged["grade"] == 1)).sum() > 0.75 * (judged["grade"] == 1).sum()
    assert (flagged & (judged["grade"] == 0)).sum() < 0.01 * (judged["grade"] == 0).sum()


def test_a_sample_of_the_labels_gives_the_chances_of_all(spark):
    """Made-up texts, a tenth of them toxic; a made-up insult is in most of those and in some others."""
    rng = random.Random(5)
    rows = [(i, int(i % 11 == 0), "zork" if rng.random() < (0.6 if i % 11 == 0 else 0.1) else "calm") for i in range(6600)]
    table = spark.createDataFrame(rows, "doc_id bigint, grade int, text string")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "grade")
    sampled, whole = toxicity.learn(docs, labels, sample=600), toxicity.learn(docs, labels)
    for text in (b"zork", b"calm"):
        p, q = sampled.chances(text)[0], whole.chances(text)[0]
        assert abs(np.log(p / (1 - p)) - np.log(q / (1 - q))) < 0.6


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "a b")], "doc_id bigint, text string")
    for labels in ([], [(2, 0)], [(2, None)], [(0, 1), (1, 0)]):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id bigint, grade int"))
        assert all(0 <= r.f.severity <= 1 for r in docs.select(toxicity.graded(F.col("text"), model, spark).alias("f")).collect())


# --- licences ---------------------------------------------------------------------------------


def test_licence_passages_are_found_anywhere_in_a_text():
    found = licences.Templates(licences.templates())
    mit = licences.templates()[-4][1]
    filler = "some words of the text that are under no license at all. " * 30
    text = f"{filler}\nReleased under the MIT License.\n{filler}\n{mit.upper()}\n{filler} Licensed under CC BY-NC 4.0."
    assert [m[0] for m in found.find(text.encode())] == ["MIT", "MIT", "CC-BY-NC-4.0"]
    for odd in (None, b"", b"license", filler.encode(), b"the " * 50_000):
        assert found.find(odd) == []
    # One word in ten differs: still the same licence.
    words = mit.split()
    words[::20] = ["changed"] * len(words[::20])
    assert [m[0] for m in found.find(" ".join(words).encode())] == ["MIT"]


def test_each_licence_is_told_from_its_relatives():
    texts = licences.templates()
    found = licences.Templates(texts)
    assert {name for name, text in texts if len(text.split()) > 15} >= set(NAMES)
    for name, text in texts:
        filler = "some words before and after that say nothing of it " * 5
        assert {m[0] for m in found.find(f"{filler}. {text} {filler}".encode())} == {name}, text
    bsd = dict(texts)["BSD-3-Clause"].replace("the copyright holder nor", "Example University nor")
    assert [m[0] for m in found.find(bsd.encode())] == ["BSD-3-Clause"]


def test_pruning_drops_no_match():
    texts = [("x", "a b c d e f"), ("y", "b c d"), ("z", "d e f g h a b")]
    found = licences.Templates(texts, min_dice=0.6)
    rng = random.Random(2)
    for _ in range(300):
        words = [rng.choice("abcdefghz").encode() for _ in range(rng.randint(1, 14))]
        codes = found.bigrams(words)
        possible = False
        for t, size in enumerate(found.sizes):
            n = min(size, len(codes))
            possible |= n > 0 and any(found.dice(t, np.where(np.isin(codes[i:i + n], found.known), codes[i:i + n], -1 - np.arange(n))) >= 0.6
                                      for i in range(len(codes) - n + 1))
        assert bool(found.find(b" ".join(words))) == possible


# --- pages ------------------------------------------------------------------------------------


def text_of(html):
    return "\n\n".join(p[4] for p in webpages.passages(html))


def test_main_text_of_a_marked_up_page():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
    <body class="has-sidebar"><div class="cookie-notice">We use cookies</div><header><a href="/">Home</a></header>
    <nav><ul><li>Menu</ul></nav><!-- <p>gone</p> --><main><article><h1>Caf&eacute; &amp;amp; bar</h1>
    <p>One  <b>bo</b>ld&nbsp;word,<br>a &lt;tag&gt; and 1 < 2<p>Second <a href="x>y">link</a>
    <div class="ad">Buy</div><ul><li>First<li>Next</ul><form>Name <input></form>
    <section id="comments"><p>Reader says</p></section><footer>Share</footer></article></main>
    <aside>More</aside><footer>&copy; Us</footer>"""
    assert text_of(html) == "Café &amp; bar\n\nOne bold word, a <tag> and 1 < 2\n\nSecond link\n\nFirst\n\nNext"


@pytest.mark.parametrize("html,text", [(None, ""), ("", ""), ("plain", "plain"), ("<p>a</div></p><p>b", "a\n\nb"), ("<p>a<", "a<"),
                                       ("<script>x", ""), ("<p title='a>b'>c", "c"), ("<p>a <span class=ad>no <b>x</b></span>b", "a b")])
def test_broken_markup(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize("start", [
    "<article class='post category-social'>", "<article class=tag-search>", "<article class=sponsored>", "<main id=comments>",
    "<div class='page has-sidebar'>", "<section id=related-work>", "<section id=search-results>", "<div class=section id=pagination>",
    "<div style='overflow: hidden' data-role=search>", "<div title='hidden share'>", "<article><p class=notice>"])
def test_words_in_attributes_set_no_content_aside(start):
    assert text_of(f"<body>{start}<h2 id=comments>Title</h2><p>Text") == "Title\n\nText"


@pytest.mark.parametrize("aside", [
    "<div class=comment>no</div>", "<section class='comments-section'>no</section>", "<ol class=comment__list><li>no</ol>",
    "<div class='user-comments'>no</div>", "<article class=comment><p>no</article>", "<div class='ad-wrapper'>no</div>",
    "<div class=adsbygoogle>no</div>", "<script src='x.js'/>var no = 1;</script>", "</article><article class='card'><p>no</article><article>"])
def test_comments_adverts_and_teasers_are_no_part_of_an_article(aside):
    assert text_of(f"<article class=post><h1>Title</h1><p>Text{aside}<p>More</article>") == "Title\n\nText\n\nMore"


def test_teaser_articles_count_on_pages_without_any_other():
    assert text_of("<main><article class=card>One</article><article class=card>Two</article><p>Note</main>") == "One\n\nTwo\n\nNote"
    assert text_of("<article class=teaser>One</article><article><p>Text</article>") == "Text"


def test_text_that_is_mostly_a_link_stays():
    assert text_of("<p>See <a href=x>the full report by the committee</a>.") == "See the full report by the committee."


def test_layout_that_repeats_on_a_site_is_removed(spark):
    """Made-up pages without any element or class that names its role."""
    def page(i):
        return (f"<body><div class=top>Daily Planet</div><div class=x><p>Story {i} begins.</p><p>It goes on for {i} days.</p></div>"
                f"<div class=end>All rights reserved</div></body>")

    rows = [(i, f"https://News.example/{i}", page(i)) for i in range(8)] + [(8, "https://other.example/", page(8)), (9, None, None)]
    rows += [(20 + i, "//copies.example/a", page(1)) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("host", F.lit(1))
    found = {r.page_id: r.text for r in webpages.main_text(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == f"Story {i} begins.\n\nIt goes on for {i} days." for i in range(8))
    assert found[8].startswith("Daily Planet") and found[9] == "" and "Story 1" in found[20]


def test_a_notice_in_every_article_of_a_site_is_removed(spark):
    """Made-up articles with a notice that no tag or class gives away; copies of one page prove no layout."""
    def page(i):
        return f"<nav>Menu</nav><article><p>Story {i} begins.</p><div class=x9>Members read on for free</div></article>"

    rows = [(i, f"https://news.example/{i}", page(i)) for i in range(8)]
    rows += [(20 + i, f"https://copies.example/{i}", page(1 if i < 6 else i)) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in webpages.main_text(pages).collect()}
    assert all(found[i] == f"Story {i} begins." for i in range(8))
    assert all("Members" in found[20 + i] for i in range(8))


def test_near_copies_of_an_article_keep_their_text(spark):
    """Made-up articles: versions of one under several titles, and groups of versions with a notice in all of them."""
    def page(story, version, notice=""):
        body = "".join(f"<p>Part {n} of story {story} tells what happened then.</p>" for n in range(4))
        return f"<article><h1>Title {version}</h1>{body}<p>Seen {version} times.</p>{notice}</article>"

    rows = [(i, "https://one.example/", page(0, i)) for i in range(4)]
    rows += [(100 + i, "https://many.example/", page(i % 6 if i < 30 else 0, i, "<p>Read on for free</p>")) for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in webpages.main_text(pages).collect()}
    for i, _, html in rows:
        assert found[i] == text_of(html.replace("<p>Read on for free</p>", ""))


# --- neighbours -------------------------------------------------------------------------------


def test_neighbours_are_found_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32).tolist()
    vectors[100:160] = [vectors[100]] * 60  # equal vectors
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9020, []), (9040, [0.0] * 16), (9060, [float("nan")] * 16), (9080, [None] * 16), (9100, [1.0]), (0, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    x = np.array(vectors, np.float64)
    hits = 0
    assert set(found["query_id"]) == set(range(0, 3000, 20))
    for query, mine in found.groupby("query_id"):
        scores = (x * x[query]).sum(axis=1)
        scores[query] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:20]
        mine = mine.sort_values("rank")
        assert list(mine["rank"]) == list(range(1, 21)) and np.allclose(mine["score"], scores[mine["vec_id"]])
        hits += len(set(want) & set(mine["vec_id"]))
        if query == 100:
            equal = [i for i in mine["vec_id"] if 100 <= i < 160]
            assert equal and equal == list(range(101, 101 + len(equal)))
    assert hits >= 0.9 * 20 * 150


def test_long_vectors_at_a_wider_angle_are_found():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 32))[rng.integers(0, 200, 12_000)] + 0.7 * rng.normal(size=(12_000, 32))
    x *= (np.exp(rng.normal(size=12_000)) / np.linalg.norm(x, axis=1))[:, None]
    ids, hits = np.arange(12_000), 0
    for query, (_, found, _) in enumerate(neighbours.best_in_block(x[:100], ids[:100], x, ids, x[-256:], 20, 0.1, 64)):
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found))
    assert hits >= 0.95 * 20 * 100


def test_neighbours_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert neighbours.nearest_neighbours(few.where("false"), F.lit(True)).count() == 0
