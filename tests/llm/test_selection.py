"""Classifier, mixing, url verdicts, licence notices, boilerplate lines and components on made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import licenses, line_templates, mixing, quality_votes, urls
from gridcast.llm.components import connected_components
from tests.llm.conftest import words


def test_votes_tell_texts_apart(spark, none):
    good = [(i, words(i, 40) + ". " + words(i + 500, 9), 1) for i in range(80)]
    bad = [(100 + i, " ".join(w.upper() + "!!" for w in words(i, 30).split()), 0) for i in range(60)]
    frame = spark.createDataFrame(good + bad + [(900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    model = quality_votes.fit_votes(frame.drop("quality"), frame.where("doc_id % 2 = 0").drop("text"))
    scores = {r.doc_id: r.score for r in quality_votes.score_quality(frame.drop("quality"), model).collect()}
    held = [r for r in good + bad if r[0] % 2]
    assert all((scores[k] >= 0.7) == (label == 1) for k, _, label in held) and 0 <= scores[901] <= 1
    assert quality_votes.keep_quality(none, model).count() == 0
    unlearned = quality_votes.fit_votes(frame.drop("quality"), frame.drop("text").limit(0))
    assert quality_votes.score_quality(frame, unlearned).where("score = 0.5").count() == 142


def test_mix_comes_near_its_targets(spark, docs, rows, none):
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    plan = mixing.plan_mix(docs, mixing.word_count(docs.text), docs.source, docs.doc_id)
    got = plan.collect()
    assert {r.doc_id: r["size"] for r in got} == size
    totals = defaultdict(int)
    for r in rows:
        totals[r[3]] += size[r[0]]
    order = sorted(totals, key=lambda s: (s is None, s))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, cut = {}, set()
    while True:  # share out, cut, and share out the rest again
        left = sum(totals.values()) - sum(3 * totals[s] for s in cut)
        target = {s: 3 * totals[s] if s in cut else left * weight[s] / sum(weight[x] for x in order if x not in cut) for s in order}
        over = {s for s in order if target[s] > 3 * totals[s] + 1e-9}
        if not over:
            break
        cut |= over
    assert all(r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 3 for r in got)
    assert sorted(plan.select("doc_id", "copies").collect()) == sorted((r.doc_id, r.copies) for r in got)
    assert mixing.mix(docs).count() == sum(r.copies for r in got)
    assert mixing.mix(none).count() == 0


def test_url_verdicts(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("com", "/", "block"), (None, "/", "block")]
    pages = ["http://a.org/x1", "https://b.a.ORG/x/yz?q#f", "http://ba.org/x", "http://a.org", "nothing", None, "", "x://com/", "http://my.com?a=/", "ftp://u.com/p#://a.org/x"]
    frame = spark.createDataFrame([(i, u, "own") for i, u in enumerate(pages)], "page_id long, url string, path string")
    got = urls.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert [(r.host, r.path, r.rule, r.verdict) for r in got.orderBy("page_id").collect()] == [
        ("a.org", "/x1", "a.org/x", "block"), ("b.a.org", "/x/yz", "a.org/x/y", "allow"), ("ba.org", "/x", "org/", "allow"),
        ("a.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("com", "/", "com/", "block"), ("my.com", "", None, "allow"), ("u.com", "/p", "com/", "block"),
    ]
    assert urls.judge_urls(frame, got.select("host", "path", "verdict").limit(0)).where("verdict = 'allow'").count() == len(pages)


def test_license_notices(spark, none):
    texts = [words(1, 60) + " Released under the MIT license. " + words(2, 30), "licensed under the apache license,\nversion 2.0", words(3, 50), None, "", "MIT"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licenses.find_licenses(frame, licenses.notices(spark), ["doc_id"]).collect()
    assert {(r.doc_id, r.license) for r in got} == {(0, "MIT"), (1, "Apache-2.0")}
    assert licenses.find_licenses(none, licenses.notices(spark), ["doc_id"]).count() == 0
    clashing = licenses.find_licenses(frame.withColumn("License", F.lit("own")), licenses.notices(spark), ["doc_id", "License"])
    assert clashing.columns == ["doc_id", "license", "containment", "at"] and {r.license for r in clashing.collect()} == {"MIT", "Apache-2.0"}


def test_boilerplate_goes_and_copies_stay(spark, docs, rows, none):
    cleaned = line_templates.drop_boilerplate(docs)
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == docs.columns
    for key, text, *_ in rows:
        assert texts[key] == (text.split("\n", 1)[1] if key >= 200 else text)
    copies = spark.createDataFrame([(i, "\n".join(words(k, 12) for k in range(6))) for i in range(30)], "doc_id long, text string")
    assert line_templates.drop_boilerplate(copies).select("text").distinct().count() == 1
    assert line_templates.drop_boilerplate(none).count() == 0


def test_near_copies_count_once(spark):
    # Made up: a footer in unrelated texts and in many near copies of one text, which share other lines as well.
    def copy(i):
        body = words(7, 150).split()
        for k in range(3):
            body[(37 * i + 50 * k) % 150] = f"edit{i}"
        return "\n".join(" ".join(body[a : a + 15]) for a in range(0, 150, 15))

    footer = "All rights reserved by the owners of this site"
    texts = [f"{words(i, 40)}\n{footer}\n{words(500 + i, 30)}" for i in range(20)] + [f"{copy(i)}\n{footer}" for i in range(120)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_boilerplate(frame).collect()}
    assert got == {i: t.replace(f"\n{footer}", "") for i, t in enumerate(texts)}


def test_whole_shared_blocks_go(spark):
    # Made up: unrelated texts with the same header, passage and footer of several lines each.
    header, passage, footer = ([words(900 + 10 * k + i, 9) for i in range(n)] for k, n in enumerate((2, 5, 2)))
    own = [(words(i, 40), words(300 + i, 40)) for i in range(12)]
    frame = spark.createDataFrame([(i, "\n".join([*header, a, *passage, b, *footer])) for i, (a, b) in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_boilerplate(frame).collect()}
    assert got == {i: f"{a}\n{b}" for i, (a, b) in enumerate(own)}


def test_components(spark):
    links = [(i, i + 1) for i in range(30) if i != 14] + [(50, 50), (3, 1), (None, 4), (60 + 5, 60), (70, 60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i < 15 else 15 for i in range(31)} | {50: 50, 60: 60, 65: 60, 70: 60}


def test_lines_that_only_share_numbers_stay(spark):
    # Made-up texts: one line each in a script without spaces, a lone address, numbers and a date.
    signs = "".join(chr(0x3042 + 2 * k) for k in range(30))
    rows = [(i, f"{signs[i : i + 9]}{i}{signs[2 * i % 20 :]}\nhttps://site{i}.example/{words(i, 1)}/{i}7\n{i} 20 {i + 3}.5\n2020-01-{i + 10}\n{words(i + 50, 30)}") for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in line_templates.drop_boilerplate(frame).collect()} == set(rows)


@pytest.mark.parametrize("shared", [60, 240])
def test_pages_that_are_mostly_boilerplate_are_cleaned(spark, shared):
    block = "\n".join(words(900 + k, 12) for k in range(shared // 12))
    own = {i: "\n".join(words(100 * i + k + 5000, 12) for k in range(5)) for i in range(40)}
    frame = spark.createDataFrame([(i, f"{block}\n{t}") for i, t in own.items()], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_templates.drop_boilerplate(frame).collect()} == own


def test_near_copies_count_as_one_document(spark):
    # Made-up copies of one text of 150 words in lines of 15, three words of each edited at random.
    draw = random.Random(5)
    rows = []
    for i in range(40):
        text = words(4, 150).split(" ")
        for k in draw.sample(range(150), 3):
            text[k] = f"edit{words(draw.randrange(10**6), 1)}"
        rows.append((i, "\n".join(" ".join(text[k : k + 15]) for k in range(0, 150, 15))))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in line_templates.drop_boilerplate(frame).collect()} == set(rows)


def test_votes_tell_texts_apart_by_their_words_alone(spark):
    draw = np.random.default_rng(11)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    words = ["".join(draw.choice(letters, 6)) for _ in range(240)]
    rows = [(i, i // 2 % 2, " ".join(draw.choice(words[i // 2 % 2 :: 2], 80))) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, quality int, text string")
    model = quality_votes.fit_votes(frame.drop("quality"), frame.where("doc_id % 2 = 0").drop("text"))
    held_out = quality_votes.score_quality(frame.where("doc_id % 2 = 1"), model).collect()
    right = [(r.score >= 0.5) == (r.quality == 1) for r in held_out]
    assert len(right) == 300 and np.mean(right) > 0.95
