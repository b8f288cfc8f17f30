"""Operators that have an exact answer, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from gridcast.llm import decontaminate, lattice, quality_rules, repeats, simhash

SPACED = r"[^\x20\x09-\x0D]+"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def without_repeats(rows, length):
    bodies = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(b[p : p + length] for _, b in bodies for p in range(len(b) - length + 1))
    for key, body in bodies:
        gone = bytearray(len(body))
        for p in range(len(body) - length + 1):
            if seen[body[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        kept = bytes(x for x, g in zip(body, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield key, (len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)


def test_repeats_are_removed_with_any_number_of_batches(docs, rows, none):
    expected = dict(without_repeats(rows, 200))
    for batches in (1, 4):
        got = repeats.remove_repeats(docs, 200, batches).collect()
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in got}
        assert found == expected and got[0].score == "own"
    assert sum(v[1] > 0 for v in expected.values()) >= 6
    assert repeats.remove_repeats(none).count() == 0


def test_fingerprints_and_groups(docs, rows, none):
    def fingerprint(text):
        w = re.findall(SPACED, lowered(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(64))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {k: k for k in prints}
    for _ in prints:  # plain label spreading
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (prints[k], group[k]) for k in prints}
    kept = simhash.keep_one(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(none).count() == 0


def test_benchmark_passages(spark, docs, rows, none):
    items = [(1, " ".join(rows[7][1].split()[4:30])), (2, "ONE"), (3, None), (4, ""), (5, "not in any of the texts"), (1, rows[9][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    expected = {}
    for key, text, *_ in rows:
        w, hit, found = split(text), set(), set()
        for item, passage in items:
            t = split(passage)
            size = min(10, len(t))
            windows = {tuple(t[i : i + size]) for i in range(len(t) - size + 1)} if size else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        expected[key] = (len(w), len(hit), sorted(found))
    for block in (64 << 20, 300):  # all items at once, and several blocks of them
        got = decontaminate.find_passages(docs, benchmark, block_bytes=block)
        assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in got.collect()} == expected
        clean = decontaminate.remove_contaminated(docs, benchmark, block_bytes=block)
        assert {r.doc_id for r in clean.collect()} == {k for k, v in expected.items() if not v[1]} and clean.columns == docs.columns
    assert decontaminate.find_passages(none, benchmark).count() == decontaminate.remove_contaminated(none, benchmark).count() == 0
    assert decontaminate.find_passages(docs, none.select(F.col("doc_id").alias("item_id"), "text")).where("n_hit > 0").count() == 0


def test_rule_counts(docs, rows):
    def count(text):
        text = text or ""
        w = re.findall(SPACED, text)
        lines = [x for x in text.split("\n") if re.search(SPACED, x)]
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        again = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 5)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)

    got = quality_rules.count_statistics(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {r[0]: count(r[1]) for r in rows}


def test_outliers_are_odd_texts(spark, none):
    # Made up: plain texts in a hot group and a small one, and a few full of symbols.
    plain = [(i, "some plain words in a row that say this or that " * 3 + str(i), "en" if i % 10 else None, "s") for i in range(300)]
    odd = [(1000 + i, "#### $$$$ |||| **** &&&& " * 8, "en", "s") for i in range(4)]
    frame = spark.createDataFrame([(*r, None, None) for r in plain + odd], none.schema)
    got = quality_rules.reject_outliers(quality_rules.count_statistics(frame)).where("outlier").collect()
    assert {r.doc_id for r in got} == {r[0] for r in odd}
    assert quality_rules.reject_outliers(quality_rules.count_statistics(none)).count() == 0


def test_small_groups_are_judged_by_their_own_language(spark, none):
    # Made up: a few texts in a script without spaces, one of them full of symbols, beside small English groups.
    english = [(i, "some plain words in a row that say this or that " * 3 + str(i), "en", f"s{i % 4}") for i in range(200)]
    japanese = [(1000 + i, "これは普通の文章であり特に変わったところはありません" * 3 + str(i), "ja", f"s{i % 4}") for i in range(20)]
    odd = [(2000, "#### $$$$ |||| **** &&&& " * 8, "ja", "s0")]
    frame = spark.createDataFrame([(*r, None, None) for r in english + japanese + odd], none.schema)
    got = quality_rules.reject_outliers(quality_rules.count_statistics(frame)).where("outlier").collect()
    assert {r.doc_id for r in got} == {2000}


def test_likelihoods(docs, rows, none):
    pieces = sorted({bytes([b]) for b in range(256)} | {b" a", b" ab", b"ab", b"on", b"st", b"est", b" the"})
    train = F.col("doc_id") % 3 != 0
    words = {r[0]: re.findall(SPACED, lowered(r[1])) + [None] for r in rows}
    seen = Counter(w for k, ws in words.items() if k % 3 for w in ws)
    total = sum(seen.values())
    for common in (1 << 18, 3):  # nearly all words sent to the tasks, or nearly all joined
        got = {r.doc_id: r for r in lattice.score_texts(docs, train, pieces, common=common).collect()}
        for key, ws in words.items():
            r = got[key]
            base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert lattice.score_texts(none, train, pieces).count() == 0


def test_lattice_sums_over_all_segmentations():
    import numpy as np

    pieces = sorted({bytes([b]) for b in range(256)} | {b"ab", b"abc", b" a", b"ca"})
    chances = np.append(np.arange(1, len(pieces) + 1) / sum(range(1, len(pieces) + 1)), 0)
    known = dict(zip(pieces, chances))

    def total(word):
        sums = [1.0]
        for j in range(1, len(word) + 1):
            sums.append(sum(sums[i] * known.get(word[i:j], 0) for i in range(j)))
        return math.log(sums[-1])

    some = [b"abcab", b"", b"c", b"abc" * 9, *[b"cabab"] * 40]  # few and many words of the same length
    assert np.allclose(lattice.log_chances(some, lattice.PieceTable(pieces), chances), [total(b" " + w) for w in some])
    assert np.isfinite(lattice.log_chances([b"abcz" * 2000], lattice.PieceTable(pieces), chances)).all()


def test_expected_pieces_are_the_same_one_by_one_and_together():
    import numpy as np

    table = lattice.PieceTable(sorted({bytes([b]) for b in range(256)} | {b"ab", b"abc", b" a", b"ca"}))
    chances = np.append(np.full(len(table.hashes) - 1, 1 / 300), 0)
    one = lattice.expected_counts([b"abcab"], np.ones(1), table, chances)
    many = lattice.expected_counts([b"abcab"] * 40, np.ones(40), table, chances)
    assert np.allclose(40 * one, many) and one.sum() > 1


def test_recurring_words_are_likelier_and_long_ones_take_seconds(spark, none):
    import time

    # Made up: a word that recurs, one as long that does not, and a word of a million bytes.
    rows = [(i, "zqxjk and other words", None, None, None, None) for i in range(200)] + [(900, "zqxjk"), (901, "kjxqz"), (902, "xy" * 500_000)]
    frame = spark.createDataFrame([(*r[:2], None, None, None, None) for r in rows], none.schema)
    begun = time.monotonic()
    pieces = [bytes([b]) for b in range(256)]
    scores = {r.doc_id: r.score for r in lattice.score_texts(frame, F.col("doc_id") < 900, pieces).collect()}
    assert scores[900] > scores[901] + 3 and math.isfinite(scores[902])
    assert time.monotonic() - begun < 60
