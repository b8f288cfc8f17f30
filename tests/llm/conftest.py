"""Small corpora made up for the tests, with nulls, empty and long texts, ties and clashing columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string"


def words(seed: int, n: int) -> str:
    """`n` invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeghilnorstu") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: prose, copies, near copies, shared lines, repeated words, odd and empty rows."""
    made = [(i, words(i, 30 + 7 * i) + "\n" + words(1000 + i, 20), "en", f"s{i % 3}") for i in range(40)]
    long = words(77, 4000)
    made += [(100, made[3][1], "en", "s0"), (101, made[3][1], None, None), (102, made[5][1].replace(" ", "  ", 3), "fr", "s1")]
    made += [(103, None, None, None), (104, "", "en", "s1"), (105, " \n\t ", "en", "s2"), (106, "one", "de", "s0"), (107, "é ü\nñ", "es", "s0")]
    made += [(108, long, "en", "s2"), (109, "x" * 700, "en", "s2"), (110, long[500:1500] + " Tail", "en", "s0"), (111, "AB cd " * 90, "en", "s0")]
    made += [(200 + i, f"Share this page {i} with your friends today please now\n{words(2000 + i, 40)}\n{words(3000 + i, 15)}", "en", "s1") for i in range(8)]
    return [(*r, "own", "own") for r in made]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
