"""Remove long byte strings that occur more than once, found by a family of sparse suffix arrays."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import texts

GRAM = 32  # bytes by which suffixes are ordered
BLOCK = 8  # windows that are judged together before single ones
ORDER_BITS = 40  # kept of the hash that orders suffixes: it only proposes matches
UNIT = "id long, first int, n int, core long, whole long"


class Runs:
    """Runs of consecutive windows that share a suffix: bytes `first` to `first + n - 1 + length`.

    Every `length`-byte window of a text is represented by the suffix inside it whose first `GRAM` bytes
    have the smallest hash (the leftmost of equals). The choice depends on nothing but the window's
    bytes, so equal windows are represented by equal suffixes at the same distance; about one suffix
    in a hundred is chosen.
    """

    def __init__(self, piece: texts.Piece, length: int) -> None:
        self.length, self.sums = length, piece.prefix_sums()
        data, offsets = piece.data, piece.offsets
        if len(data) < length:
            self.first = self.n = self.suffix = np.zeros(0, dtype=np.int64)
            self.core = np.zeros(0, dtype=np.uint64)
            return
        starts = np.arange(len(data) - GRAM + 1)
        grams = texts.span_hashes(self.sums, starts, starts + GRAM)
        bits = np.uint64(int(len(data)).bit_length())
        least = (grams >> bits << bits) | starts.astype(np.uint64)
        width, held = length - GRAM + 1, 1
        while held < width:
            step = min(held, width - held)
            least = np.minimum(least[:-step], least[step:])
            held += step
        suffix = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        whole = np.arange(len(suffix)) + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(suffix)]
        new = np.ones(len(suffix), dtype=bool)
        new[1:] = (suffix[1:] != suffix[:-1]) | ~whole[:-1]
        self.first = np.flatnonzero(new & whole)
        self.n = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1 - self.first
        self.suffix = suffix[self.first]
        self.core = grams[self.suffix]

    def whole(self) -> np.ndarray:
        """A hash of all bytes of each run and of where its windows lie around the suffix."""
        place = (self.suffix - self.first).astype(np.uint64) * texts.BASE + self.n.astype(np.uint64)
        return texts.mixed(texts.span_hashes(self.sums, self.first, self.first + self.n - 1 + self.length) + texts.mixed(place))

    def only(self, rows: np.ndarray) -> Runs:
        for name in ("first", "n", "suffix", "core"):
            setattr(self, name, getattr(self, name)[rows])
        return self

    def split(self, size: int) -> Runs:
        """Cut at distances from the suffix that are multiples of `size`; the core is what all windows of a part share."""
        near, far = self.suffix - self.first - self.n + 1, self.suffix - self.first
        parts = far // size - near // size + 1
        run = np.repeat(np.arange(len(parts)), parts)
        part = near[run] // size + np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)
        low, high = np.maximum(part * size, near[run]), np.minimum(part * size + size - 1, far[run])
        suffix, core = self.suffix[run], self.core[run]
        start = suffix - part * size
        shared = texts.span_hashes(self.sums, start, start - size + 1 + self.length)
        self.first, self.n, self.suffix = suffix - high, high - low + 1, suffix
        self.core = texts.mixed(shared + texts.mixed(core + part.astype(np.uint64)))
        return self


class KeyFilter:
    """A blocked Bloom filter of hashes. What it lets through is judged exactly later.

    It grows with the number of keys, up to 64 MB; beyond some 50 million keys it lets more through.
    """

    LEAST, MOST = 12, 23  # log2 of the number of 64-bit blocks

    def __init__(self, keys: DataFrame) -> None:
        """Made from the long column `key`, one number for each block."""
        keys = texts.stored(keys)
        self.blocks = min(max((keys.count() // 3).bit_length(), self.LEAST), self.MOST)
        mask = F.lit(0).cast("long")
        for k in range(3):
            place = F.shiftrightunsigned("key", 58 - self.blocks - 6 * k).bitwiseAND(F.lit(63)).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
        block = F.shiftrightunsigned("key", 64 - self.blocks)
        rows = keys.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits")).toArrow()
        self.bits = np.zeros(1 << self.blocks, dtype=np.uint64)
        self.bits[rows.column("block").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(keys), dtype=np.uint64)
        for k in range(3):
            mask |= np.uint64(1) << ((keys >> np.uint64(58 - self.blocks - 6 * k)) & np.uint64(63))
        return self.bits[keys >> np.uint64(64 - self.blocks)] & mask == mask


def _order(core: np.ndarray) -> np.ndarray:
    return (core >> np.uint64(64 - ORDER_BITS)).view(np.int64)


def _scan(docs: DataFrame, rows: Callable[[texts.Piece, np.ndarray], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """What `rows` makes of the texts and their ids, a piece at a time. `docs` has the columns (id, text)."""

    def run(batches):
        for batch in batches:
            ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
            for piece in texts.pieces(batch.column(1)):
                made = rows(piece, ids[at : at + len(piece)])
                at += len(piece)
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in made.items()})

    return docs.mapInArrow(run, schema)


class SuffixFamily:
    """Suffix arrays of the texts seen so far, at most one for each power of two of batches.

    A new batch gets a suffix array of its own, which is merged in order with every array of the family
    to find the suffixes that both hold. Before a batch comes in, arrays of equal size are merged into one
    of the next size, so each suffix is rewritten a logarithmic number of times, and never for the last batch.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self.levels: list[tuple[int, DataFrame]] = []  # (size, array), largest first
        self.shared: list[DataFrame] = []

    def add(self, docs: DataFrame) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, last), (_, other) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, texts.stored(last.union(other).distinct().sortWithinPartitions("suffix"))))
        length = self.length
        found = _scan(docs, lambda piece, ids: {"suffix": _order(Runs(piece, length).core)}, "suffix long")
        array = texts.stored(found.groupBy("suffix").agg((F.count("*") > 1).alias("again")).sortWithinPartitions("suffix"))
        self.shared.append(array.where("again").select("suffix"))
        array = array.select("suffix")
        for _, level in self.levels:
            self.shared.append(array.join(level.hint("merge"), "suffix"))
        self.levels.append((1, array))

    def repeated(self) -> DataFrame:
        """Column `key`: the suffixes that occurred more than once, as the high bits of a hash."""
        shared = self.shared[0]
        for more in self.shared[1:]:
            shared = shared.union(more)
        return shared.select(F.call_function("shiftleft", F.col("suffix"), F.lit(64 - ORDER_BITS)).alias("key"))


def _again(units: DataFrame) -> DataFrame:
    """Single windows that occur again."""
    twice = texts.stored(units.groupBy("whole").count().where("count > 1").select("whole"))
    return units.join(twice, "whole").select("id", "first", "n")


def _in_company(units: DataFrame) -> DataFrame:
    """`units` without most of those whose core is the only one of its kind: these hold no repeated window."""
    cores = units.groupBy("core").agg(F.count("*").alias("times")).where("times > 1").select(F.col("core").alias("key"))
    known = texts.share(units.sparkSession, KeyFilter(cores))

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(known.value.may_hold(batch.column("core").to_numpy().view(np.uint64))))

    return texts.stored(units.mapInArrow(run, UNIT))


def _judge(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that occur again as a whole, and keys of those that may do so in part.

    Runs with a core of their own hold no repeated window. Of runs with one core but different bytes, one of
    each kind must be looked at more closely.
    """
    kinds = texts.stored(units.groupBy("core", "whole").agg(F.count("*").alias("times"), F.min("id").alias("id")))
    repeated = units.join(kinds.where("times > 1").select("whole"), "whole").select("id", "first", "n")
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return repeated, kinds.join(mixed, "core").select(F.col("whole").bitwiseXOR(F.col("id")).alias("key"))


def repeated_ranges(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """Rows (id, first, n): runs of windows that also start elsewhere, for texts in columns (id, text).

    Rows with one id must have equal texts. The suffix arrays propose candidates. They are then judged by all
    of their bytes: runs of windows first, parts of eight windows of those that agree in part, and single
    windows last, so few windows are ever compared one by one.
    """
    spark = docs.sparkSession
    family = SuffixFamily(length)
    for batch in range(batches):
        family.add(docs.where(F.pmod("id", F.lit(batches)) == batch))
    near = texts.share(spark, KeyFilter(family.repeated()))
    open_runs: list = []

    def units(piece: texts.Piece, ids: np.ndarray) -> dict[str, np.ndarray]:
        runs = Runs(piece, length)
        low = np.uint64(64 - ORDER_BITS)
        runs.only(near.value.may_hold(runs.core >> low << low))
        for step, keys in enumerate(open_runs):
            doc = np.searchsorted(piece.offsets, runs.first, side="right") - 1
            runs.only(keys.value.may_hold(runs.whole() ^ ids[doc].view(np.uint64)))
            # Equal runs have equal parts: one of them is enough to judge others by.
            runs.only(np.unique(runs.whole(), return_index=True)[1]).split((BLOCK, 1)[step])
        doc = np.searchsorted(piece.offsets, runs.first, side="right") - 1
        first = (runs.first - piece.offsets[doc]).astype(np.int32)
        return {"id": ids[doc], "first": first, "n": runs.n.astype(np.int32), "core": runs.core.view(np.int64), "whole": runs.whole().view(np.int64)}

    runs, keys = _judge(texts.stored(_scan(docs, units, UNIT)))
    open_runs = [texts.share(spark, KeyFilter(keys))]
    parts, keys = _judge(_in_company(texts.stored(_scan(docs, units, UNIT))))
    open_runs = [*open_runs, texts.share(spark, KeyFilter(keys))]
    windows = _again(texts.stored(_scan(docs, units, UNIT).drop("core")))
    found = runs.union(parts).union(windows)
    return texts.stored(found.groupBy("id", "first").agg(F.max("n").alias("n")))


def _remove(text: bytes, first: np.ndarray, last: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes and maximal runs removed, and what is left of a text without the given ranges."""
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.append(True, first[1:] > last[:-1])
    starts, ends = first[new], last[np.append(new[1:], True)]
    left = [text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])]
    return int((ends - starts).sum()), len(starts), b"".join(left)


def remove_repeats(
    docs: DataFrame, length: int = 200, batches: int = 4, keep: list[str] | None = None, text: str = "text", kept_text: bool = True
) -> DataFrame:
    """Remove every byte inside a `length`-byte string that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes (null: empty), strings never cross texts, occurrences in one text and overlapping
    ones count, and all of them are removed. Beside the columns `keep` (default: all but the text) the result has
    `n_bytes`, `n_removed`, `n_spans` (maximal removed runs), `kept_sha256` and, if `kept_text`, the
    remaining bytes as `kept`. Input columns with these names give way to them.
    """
    spark = docs.sparkSession
    names = keep if keep is not None else [c for c in docs.columns if c.lower() != text.lower()]
    body = F.coalesce(docs[text].cast("binary"), F.lit(b""))
    known = docs.select(F.xxhash64(body).alias("id"), body.alias("text"))
    ranges = repeated_ranges(known, length, batches)
    touched = texts.share(spark, KeyFilter(ranges.select(F.col("id").alias("key"))))

    def hit(piece: texts.Piece, ids: np.ndarray) -> dict[str, list]:
        some = np.flatnonzero(touched.value.may_hold(ids.view(np.uint64)))
        some = some[np.unique(ids[some], return_index=True)[1]]
        return {"id": ids[some], "text": pa.array([zlib.compress(piece.text(i), 1) for i in some], pa.binary())}

    affected = _scan(known, hit, "id long, text binary")
    spans = ranges.groupBy("id").agg(F.collect_list("first").alias("first"), F.collect_list(F.col("first") + F.col("n") - 1 + length).alias("last"))

    def cut(batches_):
        for batch in batches_:
            ids, bodies, firsts, lasts = batch.columns
            done = [_remove(zlib.decompress(t.as_py()), np.array(a.as_py()), np.array(b.as_py())) for t, a, b in zip(bodies, firsts, lasts)]
            yield pa.RecordBatch.from_pydict({
                "id": ids,
                "n_removed": pa.array([d[0] for d in done], pa.int64()),
                "n_spans": pa.array([d[1] for d in done], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(d[2]).hexdigest() for d in done], pa.string()),
                "kept": pa.array([d[2] if kept_text else b"" for d in done], pa.binary()),
            })

    changed = affected.join(spans, "id").mapInArrow(cut, "id long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    changed = changed.dropDuplicates(["id"])
    results = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 if kept_text else 4]
    own = [docs[f"`{c}`"] for c in names if c.lower() not in results]
    rows = docs.select(F.struct(*own).alias("row"), F.xxhash64(body).alias("id"), F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("sha"), *([body.alias("body")] if kept_text else []))
    rows = rows.join(changed, "id", "left")
    zero = F.lit(0).cast("long")
    made = [F.col("n_bytes"), F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("kept_sha256", "sha").alias("kept_sha256")]
    return rows.select("row.*", *made, *([F.coalesce("kept", "body").alias("kept")] if kept_text else []))
