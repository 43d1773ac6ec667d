"""Each corpus operator against a plain version over small rows, and over odd and empty tables."""

import functools
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewise.llm import (
    components,
    decontaminate,
    language_id,
    line_dedup,
    page_text,
    piece_sampling,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    suffix_dedup,
    url_filter,
)
from ratewise.llm.text_arrays import text_blocks

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def rows_of(df):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()), key=str)


def words(seed, n, vocabulary=40):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


# --- near duplicates ---------------------------------------------------------


def plain_components(prints, bits=4):
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= bits:
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(prints):
        least[find(i)].append(doc_id)
    return sorted((d, f"{p:016x}", min((x for x in least[find(i)] if x is not None), default=None)) for i, (d, p) in enumerate(prints))


def test_fingerprint_links_chains_within_the_distance(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(30)]
    for v in values[:12]:
        for _ in range(6):
            for b in rng.sample(range(64), rng.randrange(1, 6)):
                v ^= 1 << b
            values.append(v)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame(signed, "fp long"))
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    mine = defaultdict(set)
    for v, (s,) in zip(values, signed):
        mine[found.get(s, s)].add(v)
    expected = defaultdict(set)
    for (_, print_, least) in plain_components(list(enumerate(values))):
        expected[least].add(int(print_, 16))
    assert sorted(map(sorted, mine.values())) == sorted(map(sorted, expected.values()))


def test_a_crowded_group_is_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "GROUP_MOST", 5000)
    values = [(1 << a) | (1 << b) for a in range(0, 60, 5) for b in range(2, 60, 7)]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"))
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert {found.get(v, v) for v in values} == {min(values)}


def test_near_duplicates_over_odd_rows(odd_docs):
    plain = [(r["doc_id"], simhash_dedup.fingerprint(r["text"])) for r in odd_docs.collect()]
    got = rows_of(simhash_dedup.near_duplicates(odd_docs))
    assert got == sorted(plain_components_with_nulls(plain), key=str)
    kept = simhash_dedup.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert Counter(i for i in ids if i is not None).most_common(1)[0][1] == 1
    assert ids.count(None) == 2 and 1 in ids and 2 not in ids and 3 not in ids


def plain_components_with_nulls(prints):
    named = [(i, p) for i, (_, p) in enumerate(prints)]
    group = {i: least for i, _, least in plain_components(named)}
    ids = defaultdict(list)
    for i, (doc_id, _) in enumerate(prints):
        ids[group[i]].append(doc_id)
    return [(d, f"{p:016x}", min((x for x in ids[group[i]] if x is not None), default=None)) for i, (d, p) in enumerate(prints)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 201), (201, 200)], "a long, b long")
    found = dict(rows_of(components.connected_components(edges)))
    assert found == {i: 0 for i in range(1, 61)} | {201: 200}


# --- benchmark overlap -------------------------------------------------------

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_overlap(docs, items):
    windows = defaultdict(set)
    for item_id, text in items:
        own = WORD.findall((text or "").translate(LOWER))
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if size and item_id is not None else 0):
            windows[tuple(own[k : k + size])].add(str(item_id))
    out = []
    for doc_id, text in docs:
        own, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        out.append((doc_id, len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out, key=str)


def test_benchmark_overlap_equals_a_plain_search(spark, make_docs, odd_docs):
    items = [(k, " ".join(words(k, 25))) for k in range(6)] + [(6, "One"), (7, "two Words"), (8, None), (None, "w1 w2"), (9, "..."), (6, "One")]
    texts = [(k, " ".join(words(k, 90)[: k + 3] + words(k % 6, 25)[k % 9 : 14 + k % 12] + words(k + 50, 10 * k))) for k in range(40)]
    docs = make_docs(texts).union(odd_docs)
    got = decontaminate.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert rows_of(got) == plain_overlap([(r["doc_id"], r["text"]) for r in docs.collect()], items)


def test_a_window_at_the_end_counts_before_texts_without_words(spark, make_docs):
    item = " ".join(words(1, 13))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    for last in (None, "", "..."):
        docs = make_docs([(1, item), (2, last)]).coalesce(1)
        assert rows_of(decontaminate.benchmark_overlap(docs, items)) == [(1, 13, 13, ["1"], True), (2, 0, 0, [], False)]


# --- repeated passages -------------------------------------------------------


def plain_without_repeats(docs, length):
    raws = [(i, (t or "").encode()) for i, t in docs]
    counts = Counter(raw[k : k + length] for _, raw in raws for k in range(len(raw) - length + 1))
    out = []
    for doc_id, raw in raws:
        gone = bytearray(len(raw))
        for k in range(len(raw) - length + 1):
            if counts[raw[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((doc_id, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("most_runs", [4000, 2])
def test_repeated_passages_equal_a_plain_count(make_docs, monkeypatch, most_runs):
    monkeypatch.setattr(suffix_dedup, "MOST_RUNS", most_runs)
    rng = random.Random(7)
    base = ["".join(rng.choice("abé ") for _ in range(60)) for _ in range(4)]
    texts = [
        (k, "".join(rng.choice(base)[rng.randrange(20) : rng.randrange(30, 60)] if rng.random() < 0.6 else "".join(rng.choices("abcdefgh", k=20)) for _ in range(6)))
        for k in range(60)
    ] + [(None, None), (3, "a" * 90), (3, ""), (3, "a" * 90), (5, "ab" * 30)]
    assert rows_of(suffix_dedup.without_repeats(make_docs(texts), 24)) == plain_without_repeats(texts, 24)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_repeated_passages_of_whole_tables(spark, folder):
    """At the length in use, every document of a table against counting all of its strings."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")).select("doc_id", "text")
    raws = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen, twice = set(), set()
    for raw in raws.values():
        for k in range(len(raw) - 399):
            string = xxhash.xxh3_128_digest(raw[k : k + 400])
            (twice if string in seen else seen).add(string)
    for row in suffix_dedup.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect():
        raw, spans, upto = raws.pop(row["doc_id"]), 0, 0
        kept = bytearray()
        for k in range(len(raw) - 399):
            if xxhash.xxh3_128_digest(raw[k : k + 400]) in twice:
                if k > upto or not spans:
                    spans += 1
                    kept += raw[upto:k]
                upto = k + 400
        kept += raw[upto:]
        assert tuple(row) == (row["doc_id"], len(raw), len(raw) - len(kept), spans, bytes(kept))
    assert not raws


# --- shared lines ------------------------------------------------------------


def test_lines_shared_by_many_sites_go(make_docs):
    notice = "All rights reserved, see the terms."
    rows = [(k, f"{page_prose(k)}\n {notice}\n", "en", f"site{k % 12}") for k in range(24)]
    rows += [(100 + k, f"A copied page that is carried by every site.\n{notice}", "en", f"site{k}") for k in range(12)]
    rows += [(200 + k, f"{page_prose(k)}\nOnly on nine.", "en", f"nine{k}") for k in range(9)]
    out = {r["doc_id"]: r for r in line_dedup.without_shared_lines(make_docs(rows)).collect()}
    assert all(out[k]["text"] == f"{page_prose(k)}\n" and out[k]["n_removed"] == 1 for k in range(24))
    assert all(out[100 + k]["n_removed"] == 0 and notice in out[100 + k]["text"] for k in range(12))
    assert all(out[200 + k]["n_removed"] == 0 for k in range(9))


def test_short_texts_lose_long_shared_lines(make_docs):
    notice = "This long notice stands below every page of every site, however short the page above it is."
    rows = [(k, f"Short {k}.\n{notice}", "en", f"site{k}") for k in range(12)]
    rows += [(20 + k, f"On two sites.\n{notice}", "en", f"site{k}") for k in range(2)]
    rows += [(30, f"{notice}\n", "en", "site1"), (31, f"{notice}\n", "en", "site1")]
    rows += [(40 + k, f"{notice}\n{notice}", "en", f"site{k}") for k in range(2)]
    out = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_shared_lines(make_docs(rows)).collect()}
    assert all(out[k] == (f"Short {k}.", 1) for k in range(12))
    assert out[20] == out[21] == ("On two sites.", 1)
    assert out[30] == out[31] == ("", 1)
    assert out[40] == out[41] == (f"{notice}\n{notice}", 0)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_shared_lines_of_whole_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    rows, blank = docs.select("doc_id", "text", "source").collect(), " \t\n\x0b\f\r"
    sites, carriers = defaultdict(set), defaultdict(set)
    for _, text, source in rows:
        if text is not None and source is not None:
            carriers[text].add(source)
            for line in text.split("\n"):
                sites[line.strip(blank)].add(source)
    expected, cut = {}, 0
    for doc_id, text, _ in rows:
        own = [x for x in (text or "").split("\n") if not x.strip(blank) or len(sites[x.strip(blank)]) < 4]
        rest = "\n".join(own)
        whole = text is None or not rest.strip(blank) and len(carriers[text]) > 1
        expected[doc_id] = text if whole else rest
        cut += expected[doc_id] != text
    assert dict(rows_of(line_dedup.without_shared_lines(docs, 4).select("doc_id", "text"))) == expected and cut


def page_prose(k):
    return f"Page {k} has words of its own, and quite enough of them to be longer than any notice below it."


def test_shared_lines_over_odd_rows(odd_docs):
    out = line_dedup.without_shared_lines(odd_docs)
    assert rows_of(out.select("doc_id", "text")) == rows_of(odd_docs.select("doc_id", "text"))
    assert set(odd_docs.columns) <= set(out.columns)


# --- sampled pieces ----------------------------------------------------------


def test_pieces_decode_to_the_text_and_repeat_by_key(odd_docs, model_path):
    import sentencepiece

    first = rows_of(piece_sampling.encoded(odd_docs, model_path))
    assert all(r[3] for r in first) and first == rows_of(piece_sampling.encoded(odd_docs.repartition(5), model_path))
    assert first != rows_of(piece_sampling.encoded(odd_docs, model_path, seed=1))
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = {r["doc_id"]: r["text"] for r in odd_docs.where("doc_id in (5, 6, 9)").collect()}
    assert all(library.decode(r[1]) == texts[r[0]] for r in first if r[0] in texts)


def test_segmentations_come_up_as_often_as_their_probability(model_path):
    with open(model_path, "rb") as file:
        sampler = piece_sampling.PieceSampler(file.read())
    chance = {}
    for node, piece in enumerate(sampler.ends):
        if piece >= 0:
            chance[sampler.content[piece].decode()] = (np.exp(sampler.chances[node]), int(piece))

    def cuts(text):
        if not text:
            yield (), 1.0
        for k in range(1, len(text) + 1):
            if text[:k] in chance:
                for rest, p in cuts(text[k:]):
                    yield (chance[text[:k]][1], *rest), p * chance[text[:k]][0]

    expected = dict(cuts(" there"))
    n = 40_000
    ids, ends = sampler.sample(["there"] * n, np.arange(n, dtype=np.uint64))
    seen = Counter(tuple(x.tolist()) for x in np.split(ids, ends[:-1]))
    total = sum(expected.values())
    assert all(abs(seen[cut] / n - p / total) < 0.015 for cut, p in expected.items())


# --- languages and quality ---------------------------------------------------

SYLLABLES = {"aa": "ba da ga la ma na".split(), "bb": "pik tik rik sik vik".split(), "cc": "oum éou çou ûom".split()}


def invented(lang, seed, n=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(make_docs, odd_docs):
    filters = language_id.train_filters(make_docs([(k, invented(lang, k), lang) for lang in SYLLABLES for k in range(60)]))
    assert filters.languages == sorted(SYLLABLES)
    texts = make_docs([(k, invented(lang, k), lang) for lang in SYLLABLES for k in range(100, 130)])
    judged = texts.select("lang", language_id.language_of(F.col("text"), filters).alias("p")).select("lang", "p.*").collect()
    assert all(r["lang"] == r["lang_pred"] and r["score"] > 0.8 for r in judged)
    odd = odd_docs.select("text", language_id.language_of(F.col("text"), filters).alias("p")).collect()
    assert all((r["p"]["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) and 0 <= r["p"]["score"] <= 1 for r in odd)


def test_a_language_of_one_much_copied_text_is_learned(make_docs):
    copied = invented("bb", 1)
    filters = language_id.train_filters(make_docs([(k, invented("aa", k), "aa") for k in range(60)] + [(100 + k, copied, "bb") for k in range(5000)]), docs_per_language=50)
    names, scores = filters.predict([copied, invented("aa", 100)])
    assert names == ["bb", "aa"] and scores.min() > 0.5


def test_more_languages_than_a_table_has_bits(make_docs):
    def text(lang, seed):
        rng = random.Random(f"{lang} {seed}")
        letters = [chr(0x4E00 + 10 * lang + k) for k in range(10)]
        return " ".join("".join(rng.choices(letters, k=3)) for _ in range(40))

    # The last languages are the rarest.
    filters = language_id.train_filters(make_docs([(k, text(lang, k), f"l{lang}") for lang in range(130) for k in range(6 if lang < 64 else 4)]))
    names, scores = filters.predict([text(lang, 100) for lang in range(130)])
    assert names == [f"l{lang}" for lang in range(130)] and scores.min() > 0.5


def test_features_are_words_and_their_n_grams():
    texts = ["", None, "añb  cd", "a", " ", "héé ab ab\n", "x" * 7, "ab"]
    found, expected = Counter(), Counter()
    for block in text_blocks(pa.array(texts), 12):
        buckets, rows = quality_classifier._features(block)
        assert len(buckets) == len(rows)
        found.update((rows + block.first).tolist())
    for k, text in enumerate(texts):
        own = (text or "").split()
        expected[k] += len(own) + sum(len(b) for a, b in zip(own, own[1:]) if a == b)
        expected[k] += sum(max(0, len(word) + 3 - size) for word in own for size in (3, 4, 5))
    assert found == +expected


def test_quality_of_held_out_texts(make_docs, odd_docs):
    def rows(start, n):
        good = [(k, invented("aa", k), 1) for k in range(start, start + n)]
        return good + [(-k, invented("aa", k).upper() + "!!" if k % 2 else "spam " * 40, 0) for k in range(start + 1, start + n)]

    spark = odd_docs.sparkSession
    model = quality_classifier.train(spark.createDataFrame(rows(0, 150), "doc_id long, text string, label int"))
    scores = dict(rows_of(quality_classifier.quality_scores(make_docs([r[:2] for r in rows(1000, 50)]), model)))
    assert np.mean([(score >= 0.5) == (doc_id > 0) for doc_id, score in scores.items()]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.quality_scores(odd_docs, model).collect())


def plain_measures(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    counts, covered = Counter(zip(own, own[1:], own[2:])), set()
    for k in range(len(own) - 2):
        if counts[tuple(own[k : k + 3])] > 1:
            covered |= {k, k + 1, k + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(own), sum(map(len, own)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_rule_measurements_equal_plain_counts(make_docs, odd_docs):
    docs = make_docs([(k, " ".join(words(k, 5 * k, 12)) + "\n| a # b\n" * (k % 4)) for k in range(40)]).union(odd_docs)
    ledger = quality_rules.rule_ledger(docs)
    got = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert rows_of(got) == sorted(((r["doc_id"], *plain_measures(r["text"])) for r in docs.collect()), key=str)
    # Texts with more words than a place has bits for are measured alike.
    assert rows_of(quality_rules.rule_ledger(docs, place_bits=5)) == rows_of(ledger)
    bits = [r["failures"] for r in ledger.collect()]
    for rule, failed, only in rows_of(quality_rules.ablations(ledger, quality_rules.BASE)):
        bit = 1 << list(quality_rules.RULES).index(rule)
        assert failed == sum(b & bit > 0 for b in bits) and only == sum(b & quality_rules.BASE.mask == bit for b in bits)


# --- pages -------------------------------------------------------------------


def test_url_rules(spark):
    urls = [
        "https://WWW.Example.com/en/x?q", "http://a.example.com/en/", "http://example.com/de/", "x://notexample.com/en/1", "http://b.net/es/1#t",
        "http://b.net/esp", "http://b.net", "http://net/es/", "no scheme", "", None, "http://a.com?x/y", "http://b.org/://c.com/",
    ]
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)], "page_id long, url string, rule string, key string")
    got = {r[0]: r[1:] for r in rows_of(url_filter.url_verdicts(pages, spark.createDataFrame(RULES, "rule string, verdict string")))}
    expected = {}
    for k, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = host.translate(LOWER)
        fits = [(r, v) for r, v in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        expected[k] = (host, path, *max(fits, key=lambda x: len(x[0]), default=(None, "allow")))
    assert got == expected


def test_main_text(spark):
    menu = "<nav><a href='/'>Home</a></nav><div>We use cookies. Accept?</div>"
    pages = [
        (1, "http://a.org/1", f"<html><script>x='<p>no</p>'</script>{menu}<p>First &amp; <b>only</b>\n here<br>next<p>five &#8211; six"),
        (2, "http://a.org/2", f"{menu}<p>Second page</p><!-- <p>hidden</p> --><footer>f</footer>"),
        (7, "http://a.org/3", f"{menu}<p>One more page of this site</p>"),
        (3, "http://b.org/1", f"{menu}<article><h1>T</h1><p title='a>b'>Text</p><div class='ad'>Buy</div><section id=comments>me too</section></article>"),
        (4, None, None), (5, "", ""), (6, "http://c.org", "plain text"),
    ]
    out = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r["page_id"]: r["text"] for r in out.collect()}
    assert got == {1: "First & only here\nnext\nfive – six", 2: "Second page", 7: "One more page of this site", 3: "T\nText", 4: "", 5: "", 6: "plain text"}
    assert all(r["n_chars"] == len(r["text"]) for r in out.collect())


def test_copies_of_a_page_keep_their_text(spark):
    menu = "<div>Start</div><div>Contact</div>"
    pages = [(k, f"http://a.org/{k}", f"{menu}<p>The same page.</p><p>Under several addresses.</p>") for k in (1, 2, 2, 3)]
    pages += [(4, "http://a.org/4", f"{menu}<p>Another page.</p>"), (7, "http://a.org/5", f"{menu}<p>And the last one.</p>")]
    pages += [(k, "http://b.org/", f"{menu}<p>Nothing else here.</p>") for k in (5, 6)]
    got = rows_of(page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).select("page_id", "text"))
    copied, alone = "The same page.\nUnder several addresses.", "Start\nContact\nNothing else here."
    assert got == [(1, copied), (2, copied), (2, copied), (3, copied), (4, "Another page."), (5, alone), (6, alone), (7, "And the last one.")]


def test_versions_of_a_page_keep_their_text(spark):
    """Neighbours that differ in one line, and pages whose articles are marked and hold the same link."""
    story = "<p>The bridge was closed for a week.</p><p>Then the river fell again.</p><p>All went home.</p>"
    pages = [(k, f"http://a.org/{k}", f"{story}<p>Version {k}</p>") for k in range(1, 5)]
    pages += [(k, f"http://b.org/{k}", f"<article><p>Text {k}</p><p><a href='/x'>See the map</a></p></article>") for k in range(5, 9)]
    got = rows_of(page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).select("page_id", "text"))
    lines = "The bridge was closed for a week.\nThen the river fell again.\nAll went home.\nVersion "
    assert got == [*[(k, f"{lines}{k}") for k in range(1, 5)], *[(k, f"Text {k}\nSee the map") for k in range(5, 9)]]


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'><article>Text</article><div class='sidebar'>Other</div></div>",
    "<article class='post no-comments'>Text<div class='share'>Share</div></article>",
    "<div id='menu-left'><main id='page-with-banner'><p>Text</p></main></div><div class='menu'>Home</div>",
    "<div class='ad'><aside><article>Buy</article></aside></div><p>Text</p>",
])
def test_a_class_does_not_drop_an_article(page):
    lines = page_text.page_lines(page)
    assert [lines[i][0] for i in page_text._main(lines)] == ["Text"]


def test_shared_places_form_a_longest_common_subsequence():
    a, b = page_text.shared_places(np.array([1, 2, 3, 9, 4, 1]), np.array([7, 1, 3, 2, 4, 8]))
    assert len(a) == 3 and list(a) == sorted(a) and list(b) == sorted(b)


@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=12))
def test_shared_places_are_as_many_as_a_plain_search_finds(one, two):
    @functools.cache
    def most(i, j):
        return 0 if i == len(one) or j == len(two) else most(i + 1, j + 1) + 1 if one[i] == two[j] else max(most(i + 1, j), most(i, j + 1))

    a, b = page_text.shared_places(np.array(one, np.int64), np.array(two, np.int64))
    assert len(a) == most(0, 0) and [one[i] for i in a] == [two[i] for i in b]
    assert (np.diff(a) > 0).all() and (np.diff(b) > 0).all()


def test_long_pages_are_aligned_in_little_memory():
    lines = np.random.default_rng(1).integers(0, 1 << 60, 6000)
    tracemalloc.start()
    a, _ = page_text.shared_places(lines, np.roll(lines, 1000))
    assert len(a) == 5000 and tracemalloc.get_traced_memory()[1] < 10_000_000
    tracemalloc.stop()


# --- empty tables ------------------------------------------------------------


def test_empty_tables(spark, make_docs, model_path):
    none = make_docs([(1, "x")]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    filters = language_id.train_filters(none)
    model = quality_classifier.train(none.select("doc_id", "text", F.lit(1).alias("label")))
    for df in (
        simhash_dedup.near_duplicates(none), simhash_dedup.without_near_duplicates(none), decontaminate.benchmark_overlap(none, items),
        suffix_dedup.without_repeats(none), line_dedup.without_shared_lines(none), piece_sampling.encoded(none, model_path),
        none.select(language_id.language_of(F.col("text"), filters)), quality_classifier.quality_scores(none, model), quality_rules.rule_ledger(none),
        url_filter.url_verdicts(pages, spark.createDataFrame(RULES, "rule string, verdict string")), page_text.main_text(pages),
    ):
        assert df.collect() == []
    some = make_docs([(1, "some words here")])
    assert decontaminate.benchmark_overlap(some, items).first()["contaminated"] is False
    assert some.select(language_id.language_of(F.col("text"), filters).alias("p")).first()["p"]["lang_pred"] == "und"
