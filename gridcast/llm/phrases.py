"""Phrase mining: word sequences that stand together more often than their parts suggest, per language."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.texts import BASE, LOWER, Piece, as_bytes, mixed, pieces, share, span_hashes, stored, words_of

SHARD_BYTES = 2 << 20
CHUNK = 1 << 15  # phrases spelled out at a time
FILTER_BITS = 1 << 29  # most bits of a filter; beyond, it lets more rare phrases through to the exact count
STOPS = np.zeros(256, dtype=bool)
STOPS[[*b".,;:!?\n\v\f\r"]] = True
IN_WORD = ~STOPS
IN_WORD[[*b" \t"]] = False
GAP = 0  # the symbol between pieces; no phrase holds it


def sorted_places(columns: list[np.ndarray]) -> np.ndarray:
    """The places of rows in the order of their columns; equal rows come in any order."""
    bits = [int(c.max(initial=1)).bit_length() for c in columns]
    if sum(bits) > 63:
        return np.lexsort(columns[::-1])
    key = columns[0].astype(np.int64)
    for column, width in zip(columns[1:], bits[1:]):
        key <<= width
        key |= column
    return np.argsort(key)


class TextIndex:
    """Burrows-Wheeler index of a sequence of word ids, for contexts of up to `depth` words.

    `before[i]` is the word in front of the i-th suffix, and `last_to_first[i]` the place of the suffix
    that begins with that word. All suffixes that begin with a phrase lie in one interval.
    """

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        ahead = np.concatenate([ids, np.zeros(depth, dtype=ids.dtype)])
        order = sorted_places([ahead[k : k + len(ids)] for k in range(depth)])
        self.before = ids[order - 1]
        self.last_to_first = np.empty(len(ids), dtype=np.int32)
        self.last_to_first[sorted_places([self.before, np.arange(len(ids))])] = np.arange(len(ids), dtype=np.int32)


@dataclass
class Phrases:
    """Phrases of one length: where their intervals start in both directions, their size, and their words."""

    forward: np.ndarray
    backward: np.ndarray
    count: np.ndarray
    words: list[np.ndarray]


def extend(index: TextIndex, starts: np.ndarray, others: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """All extensions of phrases by one word in the direction of `index`.

    Returns the phrase that each extends, its new word, its interval's start in `index` and in the index of
    the other direction, and its count.
    """
    owner = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
    first = np.cumsum(counts) - counts
    places = np.arange(len(owner), dtype=np.int32) + (starts - first).astype(np.int32)[owner]
    word = index.before[places]
    order = sorted_places([owner, word])
    owner, word, places = owner[order], word[order], places[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])
    at = np.flatnonzero(new)
    if not len(at):
        return owner, word, places, places, places
    count = np.diff(np.append(at, len(owner)))
    owner, word = owner[at], word[at]
    # In the other direction the extensions of a phrase follow one another in the order of their words.
    other = others[owner] + at - first[owner]
    real = word != GAP
    return owner[real], word[real], index.last_to_first[np.minimum.reduceat(places, at)[real]], other[real], count[real]


def enumerate_phrases(ids: np.ndarray, longest: int, wanted: Callable[[list[np.ndarray]], np.ndarray]) -> Phrases:
    """The phrases of `longest` words with their counts, grown from shorter ones that are all `wanted`.

    Phrases grow by a word in front and a word behind in turn. Each step narrows the intervals in the index
    of the text and in that of the reversed text together.
    """
    counts = np.bincount(ids)
    starts = np.cumsum(counts) - counts
    words = np.flatnonzero(counts)
    words = words[words != GAP]
    found = Phrases(starts[words], starts[words], counts[words], [words])
    forward = backward = None
    for size in range(1, longest):
        if size % 2:
            forward = forward or TextIndex(ids, longest)
            owner, word, ahead, back, count = extend(forward, found.forward, found.backward, found.count)
            words = [word, *(w[owner] for w in found.words)]
        else:
            backward = backward or TextIndex(ids[::-1], longest)
            owner, word, back, ahead, count = extend(backward, found.backward, found.forward, found.count)
            words = [*(w[owner] for w in found.words), word]
        kept = np.flatnonzero(wanted(words) if size + 1 < longest else wanted(words[:-1]) & wanted(words[1:]))
        found = Phrases(ahead[kept], back[kept], count[kept], [w[kept] for w in words])
    return found


def word_hashes(langs: pa.Array, words: pa.Array) -> np.ndarray:
    """A hash of each word in its language."""
    total = np.zeros(len(words), dtype=np.uint64)
    for column in (langs, words):
        column = as_bytes(column)
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        total = mixed(total + span_hashes(Piece(data, offsets).prefix_sums(), offsets[:-1] - offsets[0], offsets[1:] - offsets[0]))
    return total


def phrase_places(hashes: list[np.ndarray], bits: int) -> np.ndarray:
    """The bit of a filter for each phrase, from the hashes of its words in order."""
    total = np.zeros(len(hashes[0]), dtype=np.uint64)
    for h in hashes:
        total = mixed(total * BASE + h)
    return total & np.uint64(bits - 1)


def phrase_filter(frequent: DataFrame, size: int) -> np.ndarray:
    """Bits that mark the phrases of `size` words: sixteen for each phrase, `FILTER_BITS` at most."""
    bits = min(FILTER_BITS, 1 << max(15, (16 * frequent.count()).bit_length()))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                words = pc.split_pattern(batch.column(1), " ").flatten()
                langs = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), size)))
                hashes = word_hashes(langs, words).reshape(-1, size)
                yield pa.RecordBatch.from_arrays([pa.array(phrase_places(list(hashes.T), bits).astype(np.int64))], ["place"])

    places = frequent.select("lang", "phrase").mapInArrow(run, "place long")
    parts = places.groupBy(F.expr("place div 32768").alias("part")).agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("marks"))
    marks = np.zeros(bits // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        marks[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.marks, dtype=np.uint8)
    return marks


def word_ids(piece: Piece, langs: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The piece as word ids with a gap after every run of words, and the word and language of each id.

    The same word in two languages has two ids, so phrases of different languages never mix.
    """
    data = LOWER[piece.data]
    words = words_of(Piece(data, piece.offsets), IN_WORD)
    lengths = words.ends - words.starts
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    letters = data[IN_WORD[data]]
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = column.dictionary_encode()
    owners = words.owners()
    keys, ids = np.unique(coded.indices.to_numpy().astype(np.int64) * (langs.max(initial=0) + 1) + langs[owners], return_inverse=True)
    spelled = coded.dictionary.take(pa.array(keys // (langs.max(initial=0) + 1)))
    stops = np.concatenate([[0], np.cumsum(STOPS[data])])
    apart = np.ones(len(lengths), dtype=bool)  # nothing joins a word to the next one
    apart[:-1] = (stops[words.starts[1:]] != stops[words.ends[:-1]]) | (owners[1:] != owners[:-1])
    sequence = np.zeros(len(ids) + int(apart.sum()), dtype=np.int32)
    sequence[np.arange(len(ids)) + np.cumsum(apart) - apart] = ids + 1
    return sequence, spelled, keys % (langs.max(initial=0) + 1)


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 1, text: str = "text", lang: str = "lang") -> DataFrame:
    """Rows (lang, phrase, size, count): phrases of up to `longest` words that occur `least` times or more.

    Counts are over all texts of a language. Texts are lower-cased (A-Z) and cut at `.,;:!?` and line ends;
    words are parted by spaces and tabs, and overlapping occurrences count. The empty phrase has the number
    of all words. A null language is `und`.

    Every task indexes its texts a shard at a time, and the shards' counts are summed. One length is counted
    after the other: a phrase can be frequent only if the shorter ones in it are, so a filter of those keeps
    nearly all rare phrases out of the sums.
    """
    rows = docs.select(docs[text], F.coalesce(docs[lang], F.lit("und")).alias("lang"))
    found, filters = [], {}
    for size in range(1, longest + 1):
        counted = rows.mapInArrow(_count_shards(size, share(docs.sparkSession, dict(filters))), "lang string, phrase binary, size int, count long")
        counted = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("count").alias("count"))
        found.append(stored(counted.where(F.col("count") >= least)))
        if size < longest:
            filters[size] = phrase_filter(found[-1].where(F.col("size") == size), size)
    return reduce(DataFrame.union, found)


def _count_shards(size: int, filters):
    """An Arrow function that counts the phrases of `size` words in each shard of its texts."""

    def run(batches):
        for batch in batches:
            coded = batch.column(1).dictionary_encode()
            codes, names = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
            at = 0
            for piece in pieces(batch.column(0), SHARD_BYTES):
                sequence, spelled, langs = word_ids(piece, codes[at : at + len(piece)])
                at += len(piece)
                if len(sequence):
                    yield from shard_rows(sequence, spelled, langs, names)
                    pa.default_memory_pool().release_unused()

    def shard_rows(sequence, spelled, langs, names):
        if size == 1:
            counts = np.bincount(sequence)[1:]
            totals = np.bincount(langs, counts).astype(np.int64)
            seen = np.flatnonzero(totals)
            yield _rows(names.take(pa.array(seen)), pa.array([b""] * len(seen), pa.large_binary()), 0, totals[seen])
            yield _rows(names.take(pa.array(langs)), spelled, 1, counts)
            return
        hashes = np.concatenate([np.zeros(1, np.uint64), word_hashes(names.take(pa.array(langs)), spelled)])

        def wanted(words):
            marks = filters.value[len(words)]
            place = phrase_places([hashes[w] for w in words], 8 * len(marks)).astype(np.int64)
            return (marks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

        usual = wanted([np.arange(len(hashes))])
        found = enumerate_phrases(np.where(usual[sequence], sequence, GAP), size, wanted)
        for a in range(0, len(found.count), CHUNK):
            words = [w[a : a + CHUNK] - 1 for w in found.words]
            phrase = pc.binary_join_element_wise(*[spelled.take(pa.array(w)) for w in words], pa.scalar(b" ", pa.large_binary()))
            yield _rows(names.take(pa.array(langs[words[0]])), phrase, size, found.count[a : a + CHUNK])

    return run


def _rows(langs: pa.Array, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
    sizes = pa.array(np.full(len(counts), size, dtype=np.int32))
    columns = [langs.cast(pa.string()), phrases.cast(pa.binary()), sizes, pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "count"])


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The `top` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Candidates have 2 to `longest` words and occur `a >= least` times. Cut in two parts that occur `l` and
    `r` times, a phrase scores a million times a*a / (l*r), rounded down; the cut with the lowest score
    counts, the earliest among equals. A candidate goes if a longer one holds it and occurs at least
    `inside` percent as often. `n` is the number of words of the language. Equal scores rank by `a`, then by
    phrase. Empty and null texts have no phrases; a table without candidates gives no rows.
    """
    frequent = count_phrases(docs, longest, least, text, lang)
    candidates = frequent.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))

    words = F.split("phrase", " ")
    spans = [(i, k) for k in range(2, longest) for i in range(longest - k + 1)]
    if spans:
        held = F.array(*[F.when(F.col("size") > k, F.when(F.col("size") >= i + k, F.array_join(F.slice(words, i + 1, k), " "))) for i, k in spans])
        longer = candidates.where("size > 2").select("lang", F.explode(held).alias("phrase"), "a").where("phrase is not null")
        longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        free = candidates.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {inside} * a").drop("longer")
    else:
        free = candidates

    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    part = frequent.where("size > 0").select("lang", F.col("phrase").alias("part"), "count")
    cuts = cuts.withColumns({"head": F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "), "tail": F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ")})
    cuts = cuts.join(part.withColumnsRenamed({"part": "head", "count": "l"}), ["lang", "head"])
    cuts = cuts.join(part.withColumnsRenamed({"part": "tail", "count": "r"}), ["lang", "tail"])
    # Whole numbers of 38 digits: the products pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("(1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    scored = scored.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    # Ranked in parts first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = frequent.where("size = 0").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
