"""Phrase mining against plain counting."""

import re
from collections import Counter, defaultdict

from gridcast.llm import phrases
from gridcast.llm.phrases import collocations, count_phrases


def plain_counts(rows, longest=3):
    found = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in range(longest + 1):
                for i in range(len(words) - size + (size > 0)):
                    found[lang or "und"][tuple(words[i : i + size])] += 1
    return found


def plain_collocations(rows, longest, least, inside, top):
    result = []
    for lang, counts in plain_counts(rows, longest).items():
        wanted = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in wanted.items():
            holders = [b for q, b in wanted.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= inside * a for b in holders):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, counts[()], -score))
    return sorted(result)


def odd_rows(rows):
    made = [(r[1], r[2]) for r in rows]
    return made + [("a b a b a b. A b\tc! b c d e" * 30, "en"), ("a b é\vñ a, b a b", None), ("new york city " * 40, "en"), ("new york", "de")] * 3


def test_counts_equal_plain_counting_in_any_shards(spark, rows, monkeypatch):
    made = odd_rows(rows)
    docs = spark.createDataFrame(made, "text string, lang string").repartition(3)
    plain = {(lang, " ".join(p), len(p)): a for lang, c in plain_counts(made, 4).items() for p, a in c.items()}
    for size in (1000, phrases.SHARD_BYTES):
        monkeypatch.setattr(phrases, "SHARD_BYTES", size)
        found = {(r.lang, r.phrase, r["size"]): r["count"] for r in count_phrases(docs, 4).collect()}
        assert found == plain
        found = {(r.lang, r.phrase, r["size"]): r["count"] for r in count_phrases(docs, 4, least=9).collect()}
        assert found == {p: n for p, n in plain.items() if n >= 9}


def test_collocations_equal_plain_ranking(spark, rows):
    made = odd_rows(rows)
    docs = spark.createDataFrame([(t, l, "x") for t, l in made], "text string, lang string, score string")
    for longest, least, inside, top in ((3, 3, 50, 2000), (4, 2, 80, 7), (2, 5, 50, 10)):
        found = sorted(map(tuple, collocations(docs, longest, least, inside, top).collect()))
        assert found and found == plain_collocations(made, longest, least, inside, top)


def test_counts_beyond_64_bit_products(spark, monkeypatch):
    counts = spark.createDataFrame([("en", "", 0, 10**14), ("en", "a", 1, 10**13), ("en", "b", 1, 3 * 10**13), ("en", "a b", 2, 10**13 - 7)], "lang string, phrase string, size int, count long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *a: counts)
    [row] = collocations(counts).collect()
    assert row.score == 10**6 * (10**13 - 7) ** 2 // (3 * 10**26)


def test_no_rows(none):
    assert collocations(none).count() == 0
