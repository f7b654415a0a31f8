"""Mixing, sharding, near-duplicates, decontamination and language over small made-up documents."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from shoplens.llm import decontamination, language, mixing, sharding, simhash
from shoplens.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, row string, `key` string, shard string"


def table(spark, rows):
    """Documents ``(doc_id, text, lang, source)`` with extra columns named like the operators' own."""
    return spark.createDataFrame([(*r, "s", "r", "k", "x") for r in rows], SCHEMA)


def prose(rng, n, words="ab cd ef gh ij kl mn op qr st uv wx yz".split()):
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long and repeated texts; null sources; one row stored twice."""
    rng = random.Random(5)
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t", "en", "a"), (4, prose(rng, 30_000), "en", None),
            (5, "Same text here", "en", "b"), (5, "Same text here", "en", "b"), (6, "Same text here", "de", "b"),
            (7, "12 34 !", "en", "c"), (8, "é" * 50, "fr", "\U0001F600")]
    rows += [(i, prose(rng, rng.randint(1, 300)), "en", rng.choice("abc")) for i in range(10, 150)]
    return table(spark, rows)


def empty(df):
    return df.where("false")


# --- mixing -----------------------------------------------------------------------------------


def shares(sizes, weights, passes=3):
    """Targets by handing out what exceeds a limit again and again."""
    limit = [passes * s for s in sizes]
    target, fixed = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(limit[i] for i in fixed)
        free = [i for i in range(len(sizes)) if i not in fixed]
        for i in free:
            target[i] = left * weights[i] / sum(weights[j] for j in free)
        over = {i for i in free if target[i] > limit[i] + 1e-9}
        if not over:
            return target
        fixed |= over
        for i in over:
            target[i] = limit[i]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 5000, 10, 3, 700], [0, 50], [0, 0], [7], [3, 1, 90, 2, 2, 2, 500]])
def test_targets_hand_out_what_exceeds_a_limit(spark, sizes):
    sources = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.targets(mixing.cycled_weights(sources)).collect()}
    want = shares(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(want)


def test_mix_meets_every_target_to_the_word(odd):
    rows = mixing.mix(odd).collect()
    assert len(rows) == odd.count()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 3 * r.size
    for group in by_source.values():
        assert sum(r.size for r in group) == group[0].source_size
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
        # All documents of a source are taken equally often, up to one pass.
        times = [r.taken / r.size for r in group if r.size]
        assert not times or max(times) - min(times) <= 1
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix(odd.repartition(7)).collect()))
    assert mixing.mix(empty(odd)).count() == 0


def test_running_sums_cross_the_ranges_of_a_group(odd, monkeypatch):
    whole = sorted(map(repr, mixing.mix(odd).collect()))
    monkeypatch.setattr("shoplens.llm.common.RUN_ROWS", 5)
    assert sorted(map(repr, mixing.mix(odd).collect())) == whole


def test_mixed_documents_keep_their_columns_and_repeat_whole(odd):
    mixed = mixing.mixed_documents(odd)
    assert mixed.schema == odd.schema
    taken = {(r.doc_id, r.size): r for r in mixing.mix(odd).collect()}
    copies = Counter(r.doc_id for r in mixed.collect())
    for (doc_id, size), r in taken.items():
        stored = 2 if doc_id == 5 else 1
        assert abs(copies[doc_id] / stored - (r.taken / size if size else 0)) <= 1


# --- sharding ---------------------------------------------------------------------------------


def test_shards_are_equal_in_bytes_and_slots_have_no_gaps(odd):
    small = odd.where("doc_id <> 4")
    rows = sharding.shard_documents(small, shards=4).collect()
    load, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        texts[r.text_crc32].add(r.shard)
    assert len(rows) == small.count() and set(load) == set(range(4))
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in texts.values())
    assert {r.doc_id: r.size for r in sharding.shard_documents(odd).collect()}[1] == 1
    assert sharding.shard_documents(empty(odd)).count() == 0


def test_a_text_that_exceeds_a_shard_is_split(spark):
    docs = table(spark, [(i, "copy of one text", "en", "a") for i in range(1000)] + [(5000 + i, f"t {i}", "en", "a") for i in range(500)])
    load = Counter()
    for r in sharding.shard_documents(docs, shards=4).collect():
        load[r.shard] += r.size
    assert max(load.values()) < 1.02 * min(load.values())
    dealt = sharding.sharded_documents(docs.drop("shard"), shards=4)
    assert dealt.columns == [*docs.drop("shard").columns, "shard"] and dealt.count() == 1500


# --- near-duplicates --------------------------------------------------------------------------


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_linked(keys, linked):
    """By brute force: the smallest index that links lead to from each index."""
    first = list(range(len(keys)))
    changed = True
    while changed:
        changed = False
        for i in range(len(keys)):
            for j in range(i):
                if first[i] != first[j] and linked(keys[i], keys[j]):
                    first[i] = first[j] = min(first[i], first[j])
                    changed = True
    return first


def test_fingerprints_and_components_equal_a_plain_version(odd):
    docs = odd.where("doc_id < 60")
    rows = sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect())
    want = [plain_fingerprint(t) for _, t in rows]
    first = smallest_linked(want, lambda a, b: (a ^ b).bit_count() <= 2)
    found = sorted((r.doc_id, r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(i, fp, rows[k][0]) for (i, _), fp, k in zip(rows, want, first)]
    kept = simhash.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({rows[k][0] for k in first})
    assert kept.schema == docs.schema
    assert simhash.near_duplicates(empty(docs)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    rng = random.Random(8)
    one, other = prose(rng, 80), prose(rng, 80)
    docs = table(spark, [(1, one, "en", "a"), (1, other, "en", "a"), (1, one, "en", "a"), (2, one, "en", "b"), (None, other, "en", "b"),
                         (None, None, None, None), (None, "", None, None)])
    kept = sorted((r.text or "") for r in simhash.without_near_duplicates(docs).collect())
    assert kept == sorted(["", one, other])


@pytest.mark.parametrize("radius,crowded", [(1, 20_000), (2, 20_000), (2, 3), (3, 2)])
def test_no_link_is_lost_in_dense_or_crowded_buckets(spark, tmp_path, radius, crowded):
    rng = random.Random(radius)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(250):  # chains and clumps of fingerprints that differ in a few bits
        fp = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 4)):
            fp ^= 1 << rng.randrange(64)
        prints.add(fp)
    prints = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    first = smallest_linked(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius)
    table = spark.createDataFrame([(p,) for p in prints], "fp bigint").repartition(5)
    links = simhash.near_links(table, radius, crowded)
    found = {r.node: r.component for r in connected_components(links, str(tmp_path)).collect()}
    assert [found.get(p, p) for p in prints] == [prints[i] for i in first]


# --- decontamination --------------------------------------------------------------------------


def plain_hits(text, items, window):
    words = decontamination.words_of((text or "").encode())
    hit, found = set(), set()
    for item, item_text in items:
        mine = decontamination.words_of((item_text or "").encode())
        size = min(window, len(mine))
        for k in range(len(mine) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == mine[k:k + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("sent_at_once", [1 << 20, 150])
def test_benchmark_hits_equal_a_plain_search(spark, sent_at_once):
    rng = random.Random(3)
    words = "a b c d e f".split()
    items = [(i, prose(rng, rng.randint(0, 9), words)) for i in range(12)] + [(10, "Aa, bb! cc"), (10, "Aa, bb! cc"), (13, None), (14, "??")]
    texts = [prose(rng, rng.randint(0, 60), words) for _ in range(40)] + [items[3][1], "AA bb-CC " * 3, None, "", "?!"]
    texts += [f"{items[3][1]} {prose(rng, 400)}"]
    docs = table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    hits = decontamination.benchmark_hits(docs, benchmark, window=4, sent_at_once=sent_at_once)
    for r in hits.select("row.doc_id", "n_words", "n_hit", "items", "contaminated").collect():
        n, n_hit, found = plain_hits(texts[r.doc_id], items, 4)
        assert (r.n_words, r.n_hit, list(r["items"])) == (n, n_hit, found), r.doc_id
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n)
    clean = decontamination.without_benchmark(docs, benchmark, window=4)
    assert clean.schema == docs.schema and 0 < clean.count() < docs.count()
    assert decontamination.without_benchmark(docs, empty(benchmark)).count() == docs.count()


def test_item_checksums_of_stored_documents(spark, data_root):
    data = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data}/benchmark.parquet").collect()]
    found = decontamination.document_contamination(spark, data).collect()
    hit = [r for r in found if r.n_hit]
    assert len(found) == len(texts) and hit
    for r in hit:
        n, n_hit, ids = plain_hits(texts[r.doc_id], items, decontamination.WINDOW)
        assert (r.n_words, r.n_hit, r.n_items) == (n, n_hit, len(ids))
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()


# --- language ---------------------------------------------------------------------------------


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) > 0
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark, odd):
    model = language.learn(odd)
    found = {r.doc_id: r.f for r in odd.select("doc_id", language.predicted(odd["text"], model, spark).alias("f")).collect()}
    assert all(found[i].lang == "und" and found[i].score == 0 for i in (1, 2, 3, 7))
    assert found[4].lang == "en" and found[8].lang == "fr"
    nothing = language.learn(empty(odd))
    assert {r.f.lang for r in odd.select(language.predicted(odd["text"], nothing, spark).alias("f")).collect()} == {"und"}
    kept = language.in_known_language(odd, odd)
    assert kept.schema == odd.schema and {1, 2, 3, 7}.isdisjoint(r.doc_id for r in kept.collect())


def test_texts_that_several_languages_share_are_kept(spark):
    docs = spark.createDataFrame([(i, "Radio, taxi, hotel", lang) for i, lang in enumerate(("de", "en", "fr"))], "doc_id bigint, text string, lang string")
    assert language.in_known_language(docs, docs).count() == 3


def test_texts_in_other_languages_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    foreign = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
               "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια.", "人人生而自由,在尊严和权利上一律平等。"]
    made_up = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(foreign)], "doc_id bigint, text string")
    # Enough labelled texts to tell a foreign language in the same letters from rare words.
    labelled = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    kept = language.in_known_language(docs.select("doc_id", "text").unionByName(made_up), labelled)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.where(r"text rlike '\\p{L}'").collect()}


def test_batches_score_like_single_pieces(monkeypatch):
    """Against a plain sum over the pieces of each text, with texts longer than a batch."""
    texts = ["", "a", "ab cd " * 700, "xyz", "éa b" * 400]
    rng = np.random.default_rng(1)
    model = language.Languages(["x", "y", "z"], rng.integers(0, 50, (3, language.BUCKETS)))
    monkeypatch.setattr(language, "SCORED_AT_ONCE", 3_000)
    plain = [sum((model.weights[language.grams(t[i:i + 1000])].sum(axis=0) for i in range(0, len(t), 1000)), np.zeros(3)) for t in texts]
    assert np.allclose(model.likelihoods(texts), plain)


def test_only_the_most_frequent_of_many_labels_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    docs = spark.createDataFrame([(i, "some words", lang) for i, lang in enumerate("aabbbc")], "doc_id bigint, text string, lang string")
    assert list(language.learn(docs).names) == ["a", "b", "und"]


def test_long_texts_are_scored_in_full():
    counts = np.zeros((2, language.BUCKETS))
    counts[0] += np.bincount(language.grams("aaaa bbbb"), minlength=language.BUCKETS)
    counts[1] += np.bincount(language.grams("cccc dddd"), minlength=language.BUCKETS)
    model = language.Languages(["x", "y"], counts)
    text = "aaaa " * 60_000 + "cccc " * 90_000
    assert model.scores(text).argmax() == 1
