"""Score texts by a subword language model that sums over all segmentations of every word."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import texts

LN10 = math.log(10)
MARK = b" "  # begins every word, where the vocabulary file has a lower one-eighth block
FEW = 16  # up to so many equally long words are worked through one by one


def vocabulary(path: str | None = None) -> list[bytes]:
    """Pieces of a SentencePiece model as bytes, A-Z lower-cased, with every single byte added.

    `path` defaults to `piece_bpe_32k.model` in the folder that the variable TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    own = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if MARK not in piece[1:]:
                own.add(piece.lower())
    return sorted(own)


class PieceTable:
    """Looks up many byte spans in the vocabulary at once."""

    def __init__(self, pieces: list[bytes]) -> None:
        hashes = np.zeros(len(pieces), dtype=np.uint64)
        for i, piece in enumerate(pieces):
            one = texts.Piece(np.frombuffer(piece, dtype=np.uint8), np.array([0, len(piece)]))
            hashes[i] = texts.span_hashes(one.prefix_sums(), np.array([0]), np.array([len(piece)]))[0]
        # A hash table whose slots hold one piece; those that find theirs taken go to the next level.
        self.levels = []
        left = np.arange(len(pieces))
        while len(left):
            shift = np.uint64(64 - max(4, math.ceil(math.log2(len(left))) + 3))
            slots = np.full(1 << (64 - int(shift)), -1, dtype=np.int32)
            slots[(hashes[left] >> shift)[::-1]] = left[::-1]
            self.levels.append((shift, slots))
            left = left[slots[hashes[left] >> shift] != left]
        self.hashes = np.append(hashes, np.uint64(0))
        self.longest = max(map(len, pieces))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each piece, or -1."""
        found = np.full(len(hashes), -1, dtype=np.int32)
        for shift, slots in self.levels:
            at = slots[hashes >> shift]
            found = np.where(self.hashes[at] == hashes, at, found)
        return found


def _by_length(words: list[bytes]):
    """Groups of equally long words, each as rows of one byte matrix, at most a few megabytes at a time."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(sizes, kind="stable")
    edges = np.concatenate([[0], np.flatnonzero(np.diff(sizes[order])) + 1, [len(order)]])
    for a, b in zip(edges[:-1], edges[1:]):
        size = int(sizes[order[a]]) if b > a else 0
        step = max(1, (1 << 18) // (size + 1))
        for c in range(a, b, step):
            part = order[c : min(b, c + step)]
            yield part, np.frombuffer(b"".join(MARK + words[i] for i in part), dtype=np.uint8).reshape(len(part), size + 1)


def _edges(table: PieceTable, rows: np.ndarray) -> dict[int, np.ndarray]:
    """For each piece length, the piece that begins at each place of each row, or -1."""
    n, size = rows.shape
    piece = texts.Piece(np.ascontiguousarray(rows).ravel(), np.array([0, n * size]))
    sums = piece.prefix_sums()
    starts = np.arange(n * size).reshape(n, size)
    found = {}
    for k in range(1, min(size, table.longest) + 1):
        at = starts[:, : size - k + 1].ravel()
        found[k] = table.find(texts.span_hashes(sums, at, at + k)).reshape(n, size - k + 1)
    return found


class Recursion:
    """Log of a sum over all segmentations, place by place.

    The sums at the last places are held relative to the newest, so long words do not underflow.
    """

    def __init__(self, n: int, longest: int) -> None:
        self.log = np.zeros(n)
        self.near = [np.ones(n)]
        self.longest = longest

    def step(self, chances: list[np.ndarray]) -> list[np.ndarray]:
        """Add a place that pieces of 1, 2, ... bytes reach with these chances; their terms of its sum."""
        terms = [near * chance for near, chance in zip(self.near, chances)]
        total = np.sum(terms, axis=0)
        self.log = self.log + np.log(total)
        self.near = [np.ones(len(total)), *(np.minimum(near / total, 1e300) for near in self.near[: self.longest - 1])]
        return terms


def _forward(edges: dict[int, np.ndarray], chances: np.ndarray, n: int, size: int) -> list[np.ndarray]:
    """Log probability of the first 0, 1, ... bytes of each row."""
    ahead = Recursion(n, len(edges))
    logs = [ahead.log]
    for j in range(1, size + 1):
        ahead.step([chances[edges[k][:, j - k]] for k in range(1, min(j, len(edges)) + 1)])
        logs.append(ahead.log)
    return logs


def _fitting(table: PieceTable, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every piece that fits somewhere in one word: where it begins, where it ends, and which it is."""
    sums = texts.Piece(word, np.array([0, len(word)])).prefix_sums()
    parts = []
    for k in range(1, min(len(word), table.longest) + 1):
        at = np.arange(len(word) - k + 1)
        found = table.find(texts.span_hashes(sums, at, at + k))
        fits = np.flatnonzero(found >= 0)
        parts.append((fits, fits + k, found[fits]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _chain(size: int, tails: np.ndarray, heads: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log of the sum over all ways from place 0 to each place of one word, by steps from tail to head."""
    order = np.argsort(heads, kind="stable")
    first = np.searchsorted(heads[order], np.arange(size + 2)).tolist()
    tails, chances = tails[order].tolist(), chances[order].tolist()
    logs, exp, log = [0.0], math.exp, math.log
    for j in range(1, size + 1):
        newest = logs[-1]
        logs.append(newest + log(sum([exp(min(logs[tails[e]] - newest, 690.0)) * chances[e] for e in range(first[j], first[j + 1])])))
    return np.array(logs)


def log_chances(words: list[bytes], table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability, summed over all segmentations into pieces.

    `chances` has each piece's probability, and 0 at the end for spans that are no piece.
    """
    out = np.zeros(len(words))
    for part, rows in _by_length(words):
        if len(rows) <= FEW:
            for i, row in zip(part, rows):
                starts, ends, found = _fitting(table, row)
                out[i] = _chain(len(row), starts, ends, chances[found])[-1]
            continue
        out[part] = _forward(_edges(table, rows), chances, *rows.shape)[-1]
    return out


def expected_counts(words: list[bytes], weights: np.ndarray, table: PieceTable, chances: np.ndarray | None) -> np.ndarray:
    """How often each piece is expected in the words; without `chances`, at how many places it fits."""
    counts = np.zeros(len(table.hashes))

    def add(found: np.ndarray, weight: np.ndarray) -> None:
        fits = found >= 0
        counts[:] += np.bincount(found[fits], weight[fits], len(counts))

    for part, rows in _by_length(words):
        n, size = rows.shape
        if n <= FEW:
            for weight, row in zip(weights[part], rows):
                starts, ends, found = _fitting(table, row)
                share = np.ones(len(found))
                if chances is not None:
                    chance = chances[found]
                    ahead, behind = _chain(size, starts, ends, chance), _chain(size, size - ends, size - starts, chance)
                    share = chance * np.exp(ahead[starts] + behind[size - ends] - ahead[-1])
                add(found, weight * share)
            continue
        edges, weight = _edges(table, rows), weights[part]
        if chances is None:
            for found in edges.values():
                add(found.ravel(), np.repeat(weight, found.shape[1]))
            continue
        logs = _forward(edges, chances, n, size)
        behind = Recursion(n, len(edges))
        for i in range(size - 1, -1, -1):
            share = weight * np.exp(logs[i] + behind.log - logs[-1])
            found = [edges[k][:, i] for k in range(1, min(size - i, len(edges)) + 1)]
            terms = behind.step([chances[f] for f in found])
            add(np.concatenate(found), np.concatenate([share * t for t in terms]))
    return counts


@dataclass
class CommonWords:
    """Counts and scores of the most frequent words, in the order of their hashes."""

    hashes: np.ndarray
    counts: np.ndarray
    scores: np.ndarray


def _words(piece: texts.Piece) -> tuple[texts.Piece, texts.Words, np.ndarray]:
    lowered = texts.Piece(texts.LOWER[piece.data], piece.offsets)
    words = texts.words_of(lowered)
    return lowered, words, texts.span_hashes(lowered.prefix_sums(), words.starts, words.ends)


def count_words(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """Rows (hash, word, n) for every distinct lower-cased word; n counts it in the training texts only."""
    frame = docs.select(F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))

    def run(batches):
        for batch in batches:
            learn = batch.column(0).to_numpy(zero_copy_only=False)
            hashes, words, counts, row = [], [], [], 0
            for piece in texts.pieces(batch.column(1)):
                lowered, spans, h = _words(piece)
                unique, first, inverse = np.unique(h, return_index=True, return_inverse=True)
                weight = learn[row : row + len(piece)][spans.owners()]
                row += len(piece)
                hashes.append(unique)
                counts.append(np.bincount(inverse, weight, len(unique)))
                data = lowered.data.tobytes()
                words.append(np.array([data[a:b] for a, b in zip(spans.starts[first].tolist(), spans.ends[first].tolist())], dtype=object))
            if hashes:
                unique, first, inverse = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
                total = np.bincount(inverse, np.concatenate(counts), len(unique)).astype(np.int64)
                word = pa.array(np.concatenate(words)[first].tolist(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), word, pa.array(total)], names=["hash", "word", "n"])

    return frame.mapInArrow(run, "hash long, word binary, n long").groupBy("hash", "word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, ends: int, pieces: list[bytes], rounds: int = 2) -> tuple[PieceTable, np.ndarray, float, float]:
    """Piece probabilities by expectation maximization, the number of units they are shares of, and the discount of words.

    Every training word is also a piece of its own, which covers it whole. A part of one use of each word,
    the discount, is spelled in pieces of the vocabulary, which so learn how new words are made; the rest of
    its uses and the ends of texts count as units beside these pieces. The discount follows from how many words
    occur once and twice. The words' counts stay in their table, so that the model grows with the corpus;
    what returns from each round is one number for each piece of the vocabulary. The first counts take
    every place at which a piece fits.
    """
    spark = words.sparkSession
    table = PieceTable(pieces)
    shared = texts.share(spark, table)
    uses, distinct, once, twice = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = (once + 1) / (once + 2 * twice + 2)
    chances, total = None, 0.0
    for _ in range(rounds + 1):
        given = texts.share(spark, chances)

        def run(batches, given=given):
            counts = np.zeros(len(shared.value.hashes))
            for batch in batches:
                counts += expected_counts(batch.column(0).to_pylist(), np.full(len(batch), discount), shared.value, given.value)
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["piece", "n"])

        sums = words.where("n > 0").select("word").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(table.hashes))
        counts[:-1] = 0.1
        counts[sums.column("piece").to_numpy()] += sums.column("n").to_numpy()
        total = counts.sum() + uses - discount * distinct + ends + 0.1
        chances = counts / total
    return table, chances, total, discount


def _common(words: DataFrame, most: int) -> CommonWords:
    """The words above the lowest count that at most `most` words reach."""
    level = F.floor(F.log2("n") * 16)
    steps = sorted(words.where("n > 0").groupBy(level.alias("level")).count().collect(), reverse=True)
    least, held = None, 0
    for step in steps:
        held += step["count"]
        if held > most:
            break
        least = step["level"]
    rows = words.where(level >= least if least is not None else F.lit(False)).select("hash", "n", "score").toArrow()
    hashes = rows.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return CommonWords(hashes[order], rows.column("n").to_numpy()[order], rows.column("score").to_numpy()[order])


def score_texts(
    docs: DataFrame, train: Column, pieces: list[bytes], keep: list[str] | None = None, rounds: int = 2, common: int = 1 << 18, text: str = "text"
) -> DataFrame:
    """Log10 probabilities of whole texts under a subword model and under a plain word model.

    Words are runs of anything but ASCII white space with A-Z lower-cased; an end token follows the
    last. The rows that `train` marks are learned from. Adds, beside the columns `keep` (default: all but
    the text), `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (add-one word
    frequencies) and `score`: the sum over every segmentation of each word into vocabulary pieces, the
    word itself among them if training has it. Words may have any length.
    A null or empty text is only its end token.

    Each distinct word is scored once. The `common` most frequent ones are sent to all tasks, which sum
    them up while reading; the rest are few per text and meet their scores in a join, so no
    word is frequent enough there to crowd a partition.
    """
    spark = docs.sparkSession
    learned = F.coalesce(train, F.lit(False))
    words = texts.stored(count_words(docs, train, text))
    ends = docs.where(learned).count()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    table, chances, total, discount = fit_pieces(words, ends, pieces, rounds)
    model = texts.share(spark, (table, chances))

    def score(batches):
        for batch in batches:
            whole = np.maximum(batch.column(2).to_numpy() - discount, 0) / total
            with np.errstate(divide="ignore"):
                scores = np.logaddexp(log_chances(batch.column(1).to_pylist(), *model.value), np.log(whole)) / LN10
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(scores)], names=["hash", "n", "score"])

    words = texts.stored(words.select("hash", "word", "n").mapInArrow(score, "hash long, n long, score double"))
    shared = texts.share(spark, _common(words, common))

    def read(piece: texts.Piece) -> dict:
        _, spans, hashes = _words(piece)
        known = shared.value
        at = np.searchsorted(known.hashes, hashes)
        at[at == len(known.hashes)] = 0
        found = known.hashes[at] == hashes if len(known.hashes) else np.zeros(len(hashes), dtype=bool)
        owner, at = spans.owners()[found], at[found]
        rare = np.split(hashes[~found].view(np.int64), np.cumsum(np.bincount(spans.owners()[~found], minlength=len(piece)))[:-1])
        return {
            "n_words": spans.counts(),
            "known": np.bincount(owner, minlength=len(piece)),
            "base": np.bincount(owner, np.log10(known.counts[at] + 1.0), len(piece)),
            "common": np.bincount(owner, known.scores[at], len(piece)),
            "rare": rare,
        }

    names = keep if keep is not None else [c for c in docs.columns if c.lower() != text.lower()]
    kept = F.struct(*[docs[f"`{c}`"] for c in names], F.monotonically_increasing_id().alias("\u0001row"))
    rows = docs.select(kept.alias("kept"), F.col(text).alias("text"))
    rows = texts.stored(texts.annotate(rows, read, "n_words long, known long, base double, common double, rare array<long>"))
    row = F.col("kept")["\u0001row"]
    rare = rows.select(row.alias("row"), F.explode("rare").alias("hash")).join(words, "hash").groupBy("row")
    rare = rare.agg(F.sum(F.log10(F.col("n") + 1.0)).alias("more_base"), F.sum("score").alias("more"), F.count(F.when(F.col("n") > 0, 1)).alias("more_known"))
    rows = rows.join(rare, row == rare["row"], "left")

    def with_rest(name: str, rest: str) -> Column:
        return F.col(name) + F.coalesce(rest, F.lit(0))

    n_tokens = F.col("n_words") + 1
    results = {
        "n_tokens": n_tokens,
        "n_known": with_rest("known", "more_known") + int(ends > 0),
        "train_tokens": F.lit(tokens).cast("long"),
        "base_score": with_rest("base", "more_base") + math.log10(ends + 1) - n_tokens * math.log10(tokens + distinct + 1),
        "score": with_rest("common", "more") + math.log10((ends + 0.1) / total),
    }
    own = [F.col("kept")[c].alias(c) for c in names if c.lower() not in results]
    return rows.select(*own, *[v.alias(c) for c, v in results.items()])
