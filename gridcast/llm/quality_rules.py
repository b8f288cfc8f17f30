"""Quality rules: counts per text, and outliers by robust covariance estimates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import texts

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE = np.arange(256) != 10
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
COUNTS = "n_words long, word_chars long, n_symbols long, n_upper long, n_dup_lines long, n_repeat_words long, n_stutters long"
MEASURES = ("length", "symbols", "upper", "dup_lines", "stutters")
# Spread that clean texts may show in each measure even where a whole group agrees exactly.
FLOORS = np.array([0.15, 0.08, 0.08, 0.12, 0.12])
COVERAGE = 0.75
# Factor that makes the scatter of the central 75% consistent for normal data in five dimensions.
CONSISTENCY = 1.41
PRIOR_ROWS = 50  # rows that the estimate of a language counts for in that of each of its groups
FIT = "struct<centre: array<double>, precision: array<double>, scatter: array<double>>"
ODD = [texts.mixed(np.array([j + 1], dtype=np.uint64))[0] | np.uint64(1) for j in range(64)]


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` consecutive words, by the position of the first."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        out += hashes[j : j + n] * ODD[j]
    return texts.mixed(out)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of keys that occur more than once, and the number of repeats behind each key's first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    marks, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    marks[order[1:][same]] = marks[order[:-1][same]] = True
    later[order[1:][same]] = True
    return marks, later


def repeated_words(hashes: np.ndarray, words: texts.Words, size: int = 5) -> np.ndarray:
    """Marks of the words inside `size`-word windows that a text holds at least twice."""
    owner = words.owners()
    keys = window_hashes(hashes, size)
    at = np.flatnonzero(owner[: len(keys)] == owner[size - 1 :][: len(keys)])
    marks, _ = _repeated(texts.mixed(keys[at] + owner[at].astype(np.uint64) * texts.BASE))
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    change[at[marks]] += 1
    change[at[marks] + size] -= 1
    return np.cumsum(change[:-1]) > 0


def _count(piece: texts.Piece) -> dict[str, np.ndarray]:
    sums = piece.prefix_sums()
    words = texts.words_of(piece)
    in_word = texts.NOT_SPACE[piece.data]
    lines = texts.words_of(piece, LINE)
    before = np.concatenate([[0], np.cumsum(in_word)])
    worded = before[lines.ends] > before[lines.starts]
    owner = lines.owners()[worded]
    keys = texts.span_hashes(sums, lines.starts[worded], lines.ends[worded])
    _, later = _repeated(texts.mixed(keys + owner.astype(np.uint64) * texts.BASE))
    hashes, speaker = texts.span_hashes(sums, words.starts, words.ends), words.owners()
    stutters = (hashes[1:] == hashes[:-1]) & (speaker[1:] == speaker[:-1])
    return {
        "n_words": words.counts(),
        "word_chars": _sums(in_word & ((piece.data & 0xC0) != 0x80), piece.offsets),
        "n_symbols": _sums(SYMBOLS[piece.data], piece.offsets),
        "n_upper": _sums(UPPER[piece.data], piece.offsets),
        "n_dup_lines": np.bincount(owner[later], minlength=len(piece)),
        "n_repeat_words": _sums(repeated_words(hashes, words), words.first),
        "n_stutters": np.bincount(speaker[1:][stutters], minlength=len(piece)),
    }


def count_statistics(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Counts of every whole text, beside the columns `keep` (default: all but the text).

    `n_words` (runs of anything but white space), `word_chars` (characters in them), `n_symbols`
    (characters #*$%&|<>), `n_upper` (letters A-Z), `n_dup_lines` (lines with a word that equal an
    earlier line), `n_repeat_words` (words in five-word windows that the text holds twice or more) and
    `n_stutters` (words equal to the word before).
    A null or empty text has zeros.
    """
    return texts.annotate(docs, _count, COUNTS, text, keep)


def _measures() -> dict[str, Column]:
    """Transformed statistics; a few words more in the denominators steady short texts."""
    chars, words = F.col("word_chars") + 40.0, F.col("n_words") + 10.0
    return {
        "length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "upper": F.sqrt(F.col("n_upper") / chars),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_dup_lines") + 10.0)),
        "stutters": F.sqrt(F.col("n_stutters") / words),
    }


def _distance(x: list[Column], fit: str = "fit") -> Column:
    """Squared Mahalanobis distance from the centre of the row's group."""
    d = [x[i] - F.col(fit)["centre"][i] for i in range(len(x))]
    terms = [d[i] * d[j] * F.col(fit)["precision"][i * len(x) + j] for i in range(len(x)) for j in range(len(x))]
    return sum(terms[1:], terms[0])


def _fits(moments: DataFrame) -> DataFrame:
    """Centre and inverse scatter of each group from its means and mean products.

    A group with a `prior`, the estimate of the wider group around it, is drawn towards that with the
    weight of `PRIOR_ROWS` rows.
    """
    p = len(MEASURES)

    def solve(frames):
        for frame in frames:
            fits = []
            for n, mean, products, prior in zip(frame["n"], frame["mean"], frame["products"], frame["prior"]):
                mean = np.array(mean, dtype=float)
                scatter = np.array(products, dtype=float).reshape(p, p) - np.outer(mean, mean)
                if prior is not None:
                    own = n / (n + PRIOR_ROWS)
                    mean = own * mean + (1 - own) * np.array(prior["centre"], dtype=float)
                    scatter = own * scatter + (1 - own) * np.array(prior["scatter"], dtype=float).reshape(p, p)
                precision = np.linalg.inv(scatter * CONSISTENCY + np.diag(FLOORS**2))
                fits.append({"centre": mean.tolist(), "precision": precision.ravel().tolist(), "scatter": scatter.ravel().tolist()})
            yield pd.DataFrame({"group": frame["group"], "fit": fits})

    return moments.mapInPandas(solve, f"group string, fit {FIT}")


def _estimate(used: DataFrame, steps: int, priors: DataFrame | None = None) -> DataFrame:
    """Rows (group, fit): minimum-covariance-determinant estimates over the rows (group, x) of each group.

    With `priors`, rows (group, prior), the steps start from the prior and stay drawn towards it.
    """
    x = [F.col("x")[i] for i in range(len(MEASURES))]
    if priors is None:
        start = used.groupBy("group").agg(F.array(*[F.percentile_approx(v, 0.5, 1000) for v in x]).alias("centre"))
        flat = F.array(*[F.lit(float(v)) for v in np.diag(1 / (4 * FLOORS**2)).ravel()])
        fit = texts.stored(start.select("group", F.struct("centre", flat.alias("precision"), flat.alias("scatter")).alias("fit")))
        priors = fit.select("group", F.lit(None).cast(FIT).alias("prior"))
    else:
        fit = priors.select("group", F.col("prior").alias("fit"))
    for _ in range(steps):
        near = used.join(fit, "group").withColumn("d", _distance(x))
        limit = texts.stored(near.groupBy("group").agg(F.percentile_approx("d", COVERAGE, 1000).alias("limit")))
        inner = near.join(limit, "group").where(F.col("d") <= F.col("limit"))
        moments = inner.groupBy("group").agg(
            F.count("*").alias("n"), F.array(*[F.avg(v) for v in x]).alias("mean"), F.array(*[F.avg(v * w) for v in x for w in x]).alias("products")
        )
        fit = texts.stored(_fits(moments.join(priors, "group").select("group", "n", "mean", "products", "prior")))
    return fit


def reject_outliers(
    counted: DataFrame,
    group_by: tuple[str, ...] = ("lang", "source"),
    usable: Column | None = None,
    cutoff: float = 12.83,
    steps: int = 3,
) -> DataFrame:
    """Add `distance` and `outlier` to rows that `count_statistics` made.

    For every group (null is a value like any other) a minimum-covariance-determinant estimate is
    made over all of its rows: each concentration step keeps the three quarters of the rows nearest to
    the centre and takes their mean and covariance. The first column of `group_by` names the wider groups,
    by default the languages. These are estimated first, from medians and the fixed floors, and every
    group is drawn towards the estimate of its own wider group, the less the more rows it has. A row is an
    outlier if its squared Mahalanobis distance exceeds `cutoff` (by default the 97.5% quantile for
    five normal measures). Rows for which `usable` is false take no part in the estimates; where a group
    has no others, the estimate of its wider group judges them. Input columns named like the results give
    way to them.
    """
    measures = _measures()
    own = [c for c in counted.columns if c.lower() not in ("distance", "outlier")]
    wide, name = (F.to_json(F.struct(*[F.col(c).cast("string").alias(f"k{i}") for i, c in enumerate(by)])) for by in (group_by[:1], group_by))
    rows = texts.stored(
        counted.select(
            F.struct(*own).alias("row"),
            wide.alias("wide"),
            name.alias("group"),
            (usable if usable is not None else F.lit(True)).alias("usable"),
            F.array(*measures.values()).alias("x"),
        )
    )
    used = rows.where("usable")
    around = _estimate(used.select(F.col("wide").alias("group"), "x"), steps).select(F.col("group").alias("wide"), F.col("fit").alias("prior"))
    priors = texts.stored(rows.select("wide", "group").distinct().join(around, "wide").select("group", "prior"))
    fit = priors.join(_estimate(used.select("group", "x"), steps, priors), "group", "left").select("group", F.coalesce("fit", "prior").alias("fit"))
    x = [F.col("x")[i] for i in range(len(MEASURES))]
    judged = rows.join(fit, "group", "left").withColumn("distance", F.coalesce(_distance(x), F.lit(0.0)))
    return judged.select("row.*", "distance", (F.col("distance") > cutoff).alias("outlier"))
