"""Text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from railpulse.llm import (
    boosted_trees, html_text, licenses, mixing, neighbours, packing, quality, rows, shingle_join, toxicity, urls, word_pieces,
)

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "an") for b in ("", "ne", "so", "du", "rip")]
SCHEMA = "doc_id long, text string, source string, score string, words string"


def corpus(n: int = 120) -> list[tuple]:
    """Random texts, edited and exact copies, repeated rows, nulls and empty texts, and columns with clashing names."""
    pick = random.Random(3)
    texts = [" ".join(pick.choices(WORDS, k=pick.randrange(1, 90))) for _ in range(n)]
    for i in range(0, n, 3):
        words = texts[i].split()
        words[pick.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[i].upper()]
    texts += [None, "", " \n\t", "one", "One two", "long " * 5000]
    rows = [(i, t, f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[7], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


@pytest.mark.parametrize(("words_each", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(documents, words_each, percent):
    rows = corpus()
    sets = []
    for _, text, *_ in rows:
        words = (text or "").lower().split()
        grams = {tuple(words[i:i + words_each]) for i in range(len(words) - words_each + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    names = {r: min((rows[i][0] for i, x in enumerate(root) if x == r and rows[i][0] is not None), default=None)
             for r in set(root)}
    expected = sorted(((rows[i][0], len(s), names[root[i]]) for i, s in enumerate(sets)), key=repr)
    found = shingle_join.join_similar(documents, words_each, percent).collect()
    assert sorted(map(tuple, found), key=repr) == expected


@pytest.mark.parametrize(("size", "percent"), [(18, 80), (18, 90), (40, 80), (6, 80)])
def test_short_unrelated_sets_share_no_part(size, percent):
    draw = np.random.default_rng(9)
    keys = [shingle_join.part_keys(np.unique(draw.integers(0, 2**64, size, np.uint64)), percent) for _ in range(40000)]
    counts = np.unique(np.concatenate(keys), return_counts=True)[1]
    assert counts.max() <= 2 and sum(map(len, keys)) < 40000 * 30


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_part(percent):
    draw = np.random.default_rng(10)
    for _ in range(20000):
        common = draw.integers(0, 2**64, draw.integers(4, 45), np.uint64)
        apart = len(common) * (100 - percent) // percent
        here, there = np.unique(common), np.unique(np.append(common, draw.integers(0, 2**64, apart, np.uint64)))
        if apart:
            assert set(shingle_join.part_keys(here, percent)) & set(shingle_join.part_keys(there, percent))


def test_word_encoding_equals_the_library(documents):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(5)
    odd = ["", "I'm WE'LL 's", "a\x1cb !\x1c!", "ΑΣ İ ß ﬁ", "<|endoftext|>hi <|x", "é 漢字 12345 ½ ٣", "ab" * 300]
    odd += ["".join(chr(pick.choice([pick.randrange(32, 127), pick.randrange(0x20, 0x3000)])) for _ in range(50))
            for _ in range(200)]
    for text, (ids, decoded) in zip(odd, word_pieces.encoder(open(path, encoding="utf-8").read()).encode(odd)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<i4").tolist() == wanted
        assert decoded == library.decode(wanted, skip_special_tokens=False)
    assert word_pieces.encode_texts(documents, path).count() == len(corpus())
    assert word_pieces.encode_texts(documents.limit(0), path).count() == 0


def test_packing_loses_no_token(documents):
    import tiktoken

    packed = packing.pack(documents, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), row_tokens=64, block_tokens=3000)
    pieces = {}
    for m in packed.collect():
        ids = np.frombuffer(m.ids, f"<u{m.item_bytes}").reshape(m.n_rows, m.row_tokens)
        places = np.frombuffer(m.positions, f"<u{m.item_bytes}").reshape(m.n_rows, m.row_tokens)
        for row, place, ends, docs, offsets in zip(ids, places, m.lengths, m.documents, m.offsets):
            for start, end, doc, offset in zip(ends, ends[1:], docs, offsets):
                assert place[start:end].tolist() == list(range(end - start))
                pieces.setdefault((doc, offset), []).append(row[start:end].tolist())
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as f:
        import base64
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    encoding = tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc, text, *_ in corpus():
        if doc is not None:
            parts = sorted((o, p[0]) for (d, o), p in pieces.items() if d == doc)
            assert [t for _, p in parts for t in p] == [*encoding.encode_ordinary(text or ""), len(ranks)]


def test_best_fit_fills_rows_tightly():
    lengths = np.random.default_rng(1).integers(1, 101, 2000)
    rows = packing.best_fit_rows(lengths, 100)
    assert sorted(i for r in rows for i in r) == list(range(2000))
    assert max(lengths[r].sum() for r in rows) <= 100 and len(rows) <= 1.02 * lengths.sum() / 100 + 1


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 16))
    vectors[100:400] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (None, rows[1][1]), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, of in found.groupby("query_id"):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(3000), -score))[:5]
        hits += len(set(best) & set(of.vec_id))
        assert np.allclose(of.score, score[of.vec_id]) and of["rank"].tolist() == [1, 2, 3, 4, 5]
        if 99 <= query < 400:
            assert of.sort_values("rank").vec_id.tolist() == best.tolist()
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 300
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_license_phrases_and_overlaps(spark):
    texts = ["Under the MIT License; under the mit-license!", "Apache License, Version 2.0", "cc by-nc", "under the emit license",
             None, "", "Licensed under the Apache License, Version 2.0 and CC BY-NC-SA 4.0 license"]
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    fixed = [[(d.label, d.first_word) for d in r.detections if d.fixed] for r in rows]
    assert fixed == [[("mit", 0), ("mit", 4)], [("apache-2", 0)], [("cc-by-nc", 0)], [], [], [], [("apache-2", 3), ("cc-by-nc", 9)]]
    assert [r.n_words for r in rows] == [8, 5, 3, 4, 0, 0, 16]
    assert "cc-by-nc-sa" in {d.label for d in rows[6].detections}


def test_standard_license_notices():
    gnu = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
           "Foundation; either version {} of the License, or (at your option) any later version.")
    notices = {
        "gpl-2": gnu.format("General Public License", 2), "gpl-3": gnu.format("General Public License", 3),
        "lgpl-2.1": gnu.format("Lesser General Public License", 2.1), "agpl-3": gnu.format("Affero General Public License", 3),
        "gpl": "You should have received a copy of the GNU General Public License along with this program.",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "cddl-1": "subject to the terms of the Common Development and Distribution License (the License).",
        "epl-2": "made available under the terms of the Eclipse Public License 2.0 which is available at",
        "gfdl": "copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3",
        "apache-2": 'Licensed under the Apache License, Version 2.0 (the "License")',
        "perl": "you can redistribute it and/or modify it under the same terms as Perl itself.",
        "php-3": "This source file is subject to version 3.01 of the PHP license,",
        "bsl-1": "Distributed under the Boost Software License, Version 1.0.",
        "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
                "held liable for any damages", "cc0": "has waived all copyright and related or neighboring rights to this work"}
    detect = licenses.detector(licenses.signature_rules())()
    for label, notice in notices.items():
        assert {d[0] for d in detect(" " + re.sub("[^a-z0-9]+", " ", notice.lower()) + " ")} == {label}, label


def test_short_license_notes_and_ordinary_words():
    detect = licenses.detector(licenses.signature_rules())()
    notes = {"released under the artistic direction of Jane": set(), "available under the boost brand": set(),
             "published under ruby skies, distributed under JSON": set(), "a licensed plumber": set(),
             "MIT licensed": {"mit"}, "License: MIT": {"mit"}, "GPLv3+": {"gpl-3"}, "licensed CC-BY 4.0": {"cc-by"},
             "released under the Artistic License": {"artistic"}, "available under the Boost license": {"bsl-1"},
             "under the terms of the Ruby license": {"ruby"}, "SPDX-License-Identifier: JSON": {"json"},
             "LGPL v2.1 or later": {"lgpl-2.1"}}
    for note, labels in notes.items():
        assert {d[0] for d in detect(" " + re.sub("[^a-z0-9]+", " ", note.lower()) + " ")} == labels, note


def test_quality_statistics_and_monotone_trees():
    counts, _ = quality.text_statistics("a b c a b c\nx #|\n\nx #|\ud83d")
    assert counts == [10, 13, 4, 0, 6]
    assert quality.text_statistics(None)[0] == [0] * 5
    draw = np.random.default_rng(4)
    rows = draw.random((3000, 3))
    labels = (rows[:, 0] + 0.3 * draw.random(3000) > 0.6).astype(float)
    forest = boosted_trees.fit(rows, labels, np.array([1, -1, 0]))
    assert ((forest.probability(rows) > 0.5) == labels).mean() > 0.9
    steps = np.linspace(0, 1, 50)
    for feature, sign in ((0, 1), (1, -1)):
        line = np.full((50, 3), 0.5)
        line[:, feature] = steps
        assert (sign * np.diff(forest.probability(line)) >= -1e-12).all()
    assert boosted_trees.fit(rows[:0], labels[:0], np.zeros(3)).probability(rows[:2]).tolist() == [0.5, 0.5]


def test_disguised_words_are_restored(spark):
    pick = random.Random(6)
    insults = lambda i: [("rotten", "fool", "rotten fool")[i // 4 % 3]] * 3 if i % 4 == 0 else []
    rows = [(i, " ".join(pick.sample(of := pick.choices(WORDS, k=60) + insults(i), len(of)))) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(documents, labels)
    plain = " ".join(WORDS * 2)
    texts = [f"{plain} {x}" for x in ("r0tten f00l", "r o t t e n fooool", "r.o.t.t.e.n f*ol", "")] + [None, ""]
    scored = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", toxicity.toxicity(F.col("text"), model))
    assert [r[1] >= 0.3 for r in scored.orderBy("n").collect()] == [True, True, True, False, False, False]


def test_every_word_of_a_run_is_read():
    words = toxicity.Reader(np.zeros((27,) * 4, np.float32)).words
    for text, held in (("hello,rotten", {"hello", "rotten"}), ("l'idiot", {"l", "idiot"}), ("a/fool-b", {"a", "fool", "b"}),
                       ("worthless worth", {"worthless", "worth"}), ("我很好，你好", {"很好", "你好"})):
        assert held <= set(words(text))
    assert words(None) == words("") == []


def test_spaced_out_words_are_restored(spark):
    text = "you are a fool and the idiot is not a big old man but it was a fat cat"
    counts = toxicity.count_characters(spark.createDataFrame([(text,)] * 200, "text string"))
    words = toxicity.Reader(toxicity.character_model(counts)).words
    for spaced, whole in (("a i d i o t", "a idiot"), ("you i d i o t.", "you idiot"), ("the f a t cat", "the fat cat"),
                          ("a f 0 o l, i d i o t!", "a fool idiot"), ("д у р а к", "дурак")):
        assert words(spaced) == whole.split()


def test_article_text_of_pages():
    page = """<html><head><title>x</title></head><body><div class="site-header">Top</div><div id="cookie-notice">We, use, cookies</div>
    <div class="content"><h1>Head</h1><p>One &amp; <i>t</i>wo,<br>three<p>four<script>var a = "</p>";</script></div>
    <div id="comments"><p>Nice, very nice, so nice, thanks, bye.</p></div><footer>End</footer>"""
    assert html_text.main_text(page) == "Head One & two, three four"
    assert [html_text.main_text(x) for x in (None, "", "<p>a", "a < b", "<script>x")] == ["", "", "a", "a < b", ""]
    assert html_text.main_text("<div>" * 20000 + "deep") == "deep"


def test_wrappers_named_like_boilerplate_keep_their_article():
    text = "A paragraph of some length, with a comma."
    article, aside = f"<p>{text}</p>" * 3, '<div class="sidebar"><p>Aside</p></div>'
    for page in (f'<div class="content has-sidebar"><article>{article}</article>{aside}</div>',
                 f'<form id="page"><div class="no-sidebar">{article}{aside}</div></form><footer>End</footer>',
                 f'<div>{article}</div><div id="comments">{article * 9}</div>',
                 f"<head><title>No end tag</title><body>{article}"):
        assert html_text.main_text(page) == " ".join([text] * 3)
    assert html_text.main_text('<div class="ad">Buy now</div><footer>End</footer>') == ""


def test_articles_in_several_sections_stay_whole():
    texts = [f"Paragraph {i} of the long section." for i in range(10)]
    long = "".join(f"<p>{t}</p>" for t in texts)
    links = "<ul>" + '<li><a href="/x">Elsewhere</a></li>' * 5 + "</ul>"
    whole = " ".join([*texts, "Short one.", "Bare text."])
    for page in (f"<div><section>{long}</section><section><p>Short one.</p></section>Bare text.</div>",
                 f"<div><section><div>{long}</div></section><section><div><p>Short one.</p></div></section>Bare text.</div>"):
        assert html_text.main_text(f"<body><div>{links}</div>{page}<div>© Some company</div></body>") == whole


def test_article_text_with_names_like_boilerplate_stays():
    long = "<p>A paragraph of some length, with a comma.</p>" * 3
    text = " ".join(["A paragraph of some length, with a comma."] * 3)
    page = ('<nav>Menu</nav><article><header class="entry-header"><h1>Title</h1></header>{}<h2 class="section-header">Head</h2>'
            '<p class="related-work">Earlier work.</p><section class="relatedWork"><p>More of it.</p></section>'
            '<p class="share-price">It rose.</p><div class="share-buttons">Share</div><div class="comment-list"><p>Nice one!</p></div>'
            '<p class="ad">Buy now</p><footer>Tags</footer></article><footer>End</footer>')
    assert html_text.main_text(page.format(long)) == f"Title {text} Head Earlier work. More of it. It rose."
    plain = f'<div id="story"><h2 class="section-header">Head</h2>{long}<p class="share-price">It rose.</p></div>'
    assert html_text.main_text(f"<body><nav>Menu</nav>{plain}</body>") == f"Head {text} It rose."
    two = f'<body><article>{long}</article><article><p>A second one, shorter.</p></article><article><a href="/x">More</a></article></body>'
    assert html_text.main_text(two) == f"{text} A second one, shorter."


def test_url_rules_and_words(spark):
    cases = {"http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
             "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
             "http://x.net/es/2#y": ("x.net", "/es/2", "net/es/", "block"), "http://x.com": ("x.com", "", None, "allow"),
             "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "free casino win", "mine") for u in cases], "url string, title string, host string")
    for row in urls.judge(pages, F.col("title")).collect():
        assert tuple(row.judged)[:4] == cases[row.url] and row.host == "mine"
    assert urls.split_words({"host": "freecasinowin24", "counts": [("free", 9), ("casino", 5), ("win", 9), ("in", 50)],
                             "total": 1000}) == ["free", "casino", "win"]


def test_one_common_word_does_not_block_an_address(spark):
    # Made-up addresses: most are plain news, some hold several words of unwanted pages.
    news = [f"http://townnews.org/road/{w}" for w in ("forms", "results", "ship", "maps", "people") for _ in range(40)]
    bad = ["http://onlinecasino.net/free/bonus", "http://cheappills.net/replica/viagra", "http://warez.net/download/torrent"] * 4
    asked = {"http://townlibrary.org/download/forms": "allow", "http://town.org/track/results": "allow",
             "http://museum.org/replica/ship": "allow", "http://citybank.org/loans": "allow", "http://unseen.org/wholly/new": "allow",
             "http://onlinecasino.org/": "block", "http://unseen.com/free/download/torrent": "block"}
    text = "news of the town library road museum city bank online cheap unseen"
    pages = spark.createDataFrame([(u, text) for u in [*news, *bad, *asked]], "url string, text string")
    found = {r.url: r.judged.verdict for r in urls.judge(pages, F.col("text"), rules={"example/": "allow"}).collect()}
    assert {u: found[u] for u in asked} == asked


def test_columns_named_like_working_ones_keep_their_values(spark):
    names = ["_copies", "_copy", "_words", "_host", "_key", "_score", "_steps", "copies", "copy", "drawn", "host", "key", "place",
             "row", "steps", "words"]
    table = spark.createDataFrame([(1, "one two three", "http://a.org/b", "s", *names)],
                                  "doc_id long, text string, url string, source string, " + ", ".join(f"{n} string" for n in names))
    row = table.first()
    assert urls.judge(table, F.col("text")).drop("judged").collect() == [row]
    assert corpus_pipeline.drop_near_copies(spark, table, "").collect() == [row]
    many = table.withColumn("doc_id", F.explode(F.sequence(F.lit(1), F.lit(50))))
    mixed = mixing.mix(many, mixing.tempered_weights(many))
    assert mixed.columns == table.columns and mixed.drop("doc_id").distinct().collect() == table.drop("doc_id").collect()


def test_near_copies_are_dropped_by_row(spark):
    long = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    rows = [(1, long), (2, long + " more"), (None, long + " again"), (42, "a clean text of its own"), (None, None),
            (7, "first text under this id"), (7, "another text under the same id"), (7, "first text under this id")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(
        [rows[0], rows[3], rows[4], rows[5], rows[6]], key=repr)


def test_joined_host_names_are_split_at_unwanted_words(spark):
    page = "<title>News</title><script>var essex</script><p>Free news from the roads, and more news of the town.</p>"
    pages = spark.createDataFrame([(page,)] * 50, "html string").select(urls.visible_text(F.col("html")).alias("text"))
    hosts = ("onlinecasino", "cheappills", "freebets", "townnews", "theroads")
    split = urls.segment_hosts(spark.createDataFrame([(h,) for h in hosts], "host string"),
                               urls.add_unwanted(urls.count_words(pages, "text")))
    assert {r.host: " ".join(r.words) for r in split.collect()} == dict(zip(
        hosts, ("online casino", "cheap pills", "free bets", "town news", "the roads")))


def test_mixing_meets_target_weights(spark):
    rows = spark.range(30000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                     F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 < 9, "small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("absent", 0.0)], "source string, weight double")
    mixed = mixing.mix(rows, weights)
    share = {r.source: r["count"] / 30000 for r in mixed.groupBy("source").count().collect()}
    assert all(abs(share[s] - w) < 0.02 for s, w in (("big", 0.25), ("small", 0.25), (None, 0.5)))
    assert mixed.columns == rows.columns and mixing.mix(rows.limit(0), weights).count() == 0
    assert sorted(mixed.collect(), key=repr) == sorted(mixing.mix(rows.repartition(7), weights).collect(), key=repr)


def test_word_splits_agree_with_their_definition():
    text = "A\x1fb c\x0bd e"
    assert quality.text_statistics(text)[0][0] == len(re.findall("[^\x20\x09-\x0D]+", text))


def test_small_batches_hold_every_row_in_order():
    values = [pa.array(range(1200)), pa.array([], pa.int64()), pa.array([1200])]
    found = list(rows.small_batches(values, 500))
    assert [len(v) for v in found] == [500, 500, 200, 1]
    assert [x for v in found for x in v.to_pylist()] == list(range(1201))


def test_word_encoder_forgets_words_and_encodes_them_again():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        words = word_pieces.WordEncoder(f.read())
    first = words.encode(["Some words, some more", None])
    words.forget()
    assert not words.ids_of and not words.text_of
    assert words.encode(["Some words, some more", None]) == first
