"""Find test-set passages in training texts, by suffix arrays over the training words."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import texts

# Words are runs of digits, lower-case letters and all characters beyond ASCII.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True
SHARD = 4 << 20  # bytes of text in one suffix array; every test window is looked up once in each
BLOCK = 16 << 20  # bytes of test items that a task holds at a time, in arrays of some nine times that
LEAD = 4  # words packed into the sort key of a suffix, 16 bits of each word's hash
FOUND = """struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<string>,
    longest: struct<words: long, item: string, at: long>>"""


def _hashed_words(piece: texts.Piece) -> tuple[np.ndarray, texts.Words]:
    lowered = texts.Piece(texts.LOWER[piece.data], piece.offsets)
    words = texts.words_of(lowered, IN_WORD)
    return texts.span_hashes(lowered.prefix_sums(), words.starts, words.ends), words


def _keys(hashes: np.ndarray) -> np.ndarray:
    """Sort key of the suffix at each word: the leading bits of its first words, in order."""
    codes = np.concatenate([hashes >> np.uint64(48), np.zeros(LEAD - 1, dtype=np.uint64)])
    key = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(LEAD):
        key = (key << np.uint64(16)) | codes[j : j + len(hashes)]
    return key


class TestSuffixes:
    """Every window of the test items: where it begins, how long it is, and its range of sort keys."""

    __test__ = False

    def __init__(self, ids: list[str | None], column, window: int) -> None:
        hashes, starts, sizes, owners = [], [], [], []
        base = done = 0
        for piece in texts.pieces(column):
            h, words = _hashed_words(piece)
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                size = min(window, b - a)
                if size:
                    at = np.arange(a, b - size + 1)
                    starts.append(at + base)
                    sizes.append(np.full(len(at), size))
                    owners.append(np.full(len(at), done + i))
            hashes.append(h)
            base += len(h)
            done += len(piece)
        none = [np.zeros(0, dtype=np.int64)]
        self.ids = ids
        self.hashes = np.concatenate([*hashes, np.zeros(window, dtype=np.uint64)])
        self.starts, self.sizes, self.owners = (np.concatenate(x or none) for x in (starts, sizes, owners))
        key = _keys(self.hashes)[self.starts]
        free = np.uint64(16) * (LEAD - np.minimum(self.sizes, LEAD)).astype(np.uint64)
        open_bits = (np.uint64(1) << free) - np.uint64(1)
        order = np.argsort(key & ~open_bits)  # lookups then run through a suffix array from end to end
        self.low, self.high = (key & ~open_bits)[order], (key | open_bits)[order]
        self.starts, self.sizes, self.owners = self.starts[order], self.sizes[order], self.owners[order]


def _matches(hashes: np.ndarray, words: texts.Words, tests: TestSuffixes):
    """Word positions and test windows that agree on the whole window."""
    keys = _keys(hashes)
    order = np.argsort(keys)
    keys = keys[order]
    low = np.searchsorted(keys, tests.low, side="left")
    count = np.searchsorted(keys, tests.high, side="right") - low
    left = np.repeat(words.first[1:], words.counts()) - np.arange(len(hashes))
    some = np.flatnonzero(count)
    total = np.cumsum(count[some])
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    a = 0
    while a < len(some):  # about a million candidates at a time
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + (1 << 20), side="right")))
        window = np.repeat(some[a:b], count[some[a:b]])
        begin = np.repeat(np.cumsum(count[some[a:b]]) - count[some[a:b]], count[some[a:b]])
        at = order[low[window] + np.arange(len(window)) - begin]
        size = tests.sizes[window]
        fits = left[at] >= size
        at, window, size = at[fits], window[fits], size[fits]
        for j in range(int(size.max(initial=0))):
            inside = j < size
            same = ~inside
            same[inside] = hashes[at[inside] + j] == tests.hashes[tests.starts[window[inside]] + j]
            at, window, size = at[same], window[same], size[same]
        found.append((at, window))
        a = b
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _search(piece: texts.Piece, tests: TestSuffixes) -> dict[str, list]:
    hashes, words = _hashed_words(piece)
    n = len(piece)
    out = {"n_words": words.counts(), "spans": [[] for _ in range(n)], "items": [[] for _ in range(n)], "longest": [None] * n}
    at, window = _matches(hashes, words, tests)
    if not len(at):
        return out
    doc = np.searchsorted(words.first, at, side="right") - 1
    item = tests.owners[window]
    # Windows that follow each other in both texts are one longer match.
    shift = at - tests.starts[window]
    order = np.lexsort((at, shift, item, doc))
    doc, item, at, shift, size = doc[order], item[order], at[order], shift[order], tests.sizes[window][order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    for d, i, a, b in zip(doc[first], item[first], at[first] - words.first[doc[first]], at[last] + size[last] - words.first[doc[first]]):
        out["spans"][d].append({"first": int(a), "last": int(b)})
        if tests.ids[i] is not None:
            out["items"][d].append(tests.ids[i])
        best = out["longest"][d]
        if best is None or b - a > best["words"]:
            out["longest"][d] = {"words": int(b - a), "item": tests.ids[i], "at": int(a)}
    return out


def _blocks(benchmark: DataFrame, window: int, block_bytes: int, item: str, text: str) -> list:
    """The test items as broadcast suffix sets of about `block_bytes` of text each."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / block_bytes))
    blocks = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else items
        table = rows.toArrow()
        tests = TestSuffixes(table.column("item").to_pylist(), table.column("text"), window)
        blocks.append(texts.share(benchmark.sparkSession, tests))
    return blocks


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: list[str] | None = None,
    block_bytes: int = BLOCK,
    item: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Where each text repeats `window` words in a row of a test item.

    The words of the training texts are sorted into suffix arrays, one per shard of texts, and every
    suffix of the test items is looked up in each by binary search. Letters A-Z count as lower case.
    An item of fewer words than the window must occur whole; an item or text without words (null
    included) matches nothing. A task holds `block_bytes` of test items at a time, so any number of them
    works: beyond one block, the texts are stored once and read again for each block.

    Returns the columns `keep` (all but the text if not given) with `n_words`, `n_hit` (words inside
    matches), `items` (distinct ids as text, sorted; items with a null id count as hits but have no
    entry), and `longest`: the words, item and word position of the longest verbatim match.
    """
    names = keep if keep is not None else [c for c in docs.columns if c.lower() != text.lower()]
    blocks = _blocks(benchmark, window, block_bytes, item, text)
    kept = F.struct(*[docs[f"`{c}`"] for c in names]) if names else F.struct(F.lit(0).alias("none"))
    rows = docs.select(kept.alias("row"), docs[f"`{text}`"].alias("text"))
    if len(blocks) > 1:
        rows = texts.stored(rows.withColumn("id", F.monotonically_increasing_id()))

    def search(block, keep: list[str]) -> DataFrame:
        def work(piece):
            part = _search(piece, block.value)
            found = zip(part["n_words"].tolist(), part["spans"], part["items"], part["longest"])
            return {"found": [dict(zip(("n_words", "spans", "items", "longest"), f)) for f in found]}

        return texts.annotate(rows, work, f"found {FOUND}", keep=keep, size=SHARD).select(*keep, "found.*")

    found = search(blocks[0], [c for c in rows.columns if c != "text"])
    if len(blocks) > 1:
        more = reduce(DataFrame.unionAll, [search(block, ["id"]).where(F.size("spans") > 0) for block in blocks[1:]])
        more = more.groupBy("id").agg(
            F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"), F.max("longest").alias("longer")
        )
        found = found.join(more, "id", "left").withColumns(
            {
                "spans": F.concat("spans", F.coalesce("more_spans", F.array())),
                "items": F.concat("items", F.coalesce("more_items", F.array())),
                "longest": F.greatest("longest", "longer"),
            }
        )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(a["end"], s["first"]))).alias("n"),
            F.greatest(a["end"], s["last"]).alias("end"),
        ),
    )["n"]
    results = {
        "n_words": F.col("n_words"),
        "n_hit": covered,
        "items": F.array_sort(F.array_distinct("items")),
        "longest": F.col("longest"),
    }
    own = [F.col("row")[c].alias(c) for c in names if c.lower() not in results]
    return found.select(*own, *[v.alias(c) for c, v in results.items()])


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK,
    item: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """The rows of `docs` whose texts repeat no window of a test item; columns stay as they are."""
    blocks = _blocks(benchmark, window, block_bytes, item, text)

    def rows(of: DataFrame, block, hit: bool) -> DataFrame:
        def wanted(piece):
            hashes, words = _hashed_words(piece)
            at, _ = _matches(hashes, words, block.value)
            found = np.zeros(len(piece), dtype=bool)
            found[np.searchsorted(words.first, at, side="right") - 1] = True
            return found == hit

        return texts.keep_rows(of, wanted, text, SHARD)

    if len(blocks) == 1:
        return rows(docs, blocks[0], hit=False)
    held = texts.stored(docs.withColumn("\u0001row", F.monotonically_increasing_id()))
    hits = [rows(held.select("\u0001row", text), block, hit=True).select("\u0001row") for block in blocks]
    return held.join(reduce(DataFrame.unionAll, hits), "\u0001row", "left_anti").drop("\u0001row")
