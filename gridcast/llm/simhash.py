"""Near-duplicate texts by SimHash fingerprints, linked by a self-join of binary tries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import texts
from gridcast.llm.components import connected_components

SEED = 42
BUFFER = 1 << 18


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts, ends = (ends - sizes)[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for a in range(0, n, 1 << 16):
        part = [digest(joined[s:e], SEED) for s, e in zip(starts[a : a + (1 << 16)], ends[a : a + (1 << 16)])]
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add `fingerprint`, the 64-bit SimHash of a whole text, as a signed long.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; shingles of `shingle` words,
    repeats included, are hashed by XXH64 with seed 42; a bit is set if more than half of the hashes have
    it. A text of fewer words is one shingle; one without words (null included) has fingerprint zero.
    Keeps the columns `keep` (default: all but the text).
    """

    def work(piece):
        return {"fingerprint": [_fingerprint(piece.text(i), shingle) for i in range(len(piece))]}

    return texts.annotate(docs, work, "fingerprint long", text, keep)


def _roots(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of `labels` along links a-b; every entry then points at its smallest member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up


def _close_pairs(tree: np.ndarray, low_a, high_a, low_b, high_b, bits: int):
    """Every pair of leaves below two nodes with at most `bits` different bits."""
    size = (high_a - low_a) * (high_b - low_b)
    pair = np.repeat(np.arange(len(size)), size)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    wide = (high_b - low_b)[pair]
    a, b = low_a[pair] + k // wide, low_b[pair] + k % wide
    near = np.bitwise_count(tree[a] ^ tree[b]) <= bits
    return a[near], b[near]


def trie_links(tree: np.ndarray, groups: np.ndarray, depth: int, bits: int) -> np.ndarray:
    """Labels that join leaves at most `bits` apart, directly or through others of their group.

    `tree` holds distinct fingerprints, sorted within groups that agree on their first `depth` bits: each
    group is a subtree. Pairs of nodes are followed down together, adding up the bits in which they
    differ, and dropped beyond the budget, or once everything below them is known to be joined.
    """
    n = len(tree)
    labels = np.arange(n)
    owner = np.repeat(np.arange(len(groups) - 1), np.diff(groups))
    for step in range(1, 9):  # neighbours in the order of the leaves join dense groups at once
        a = np.flatnonzero((owner[step:] == owner[:-step]) & (np.bitwise_count(tree[step:] ^ tree[:-step]) <= bits))
        labels = _roots(labels, a, a + step)
    low_a, high_a = groups[:-1], groups[1:]
    low_b, high_b, differ = low_a, high_a, np.zeros(len(low_a), dtype=np.int64)
    while len(low_a):
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        joined = (changes[high_a - 1] == changes[low_a]) & (changes[high_b - 1] == changes[low_b]) & (labels[low_a] == labels[low_b])
        few = (high_a - low_a) * (high_b - low_b) <= 64
        now = np.flatnonzero(few & ~joined) if depth < 64 else np.flatnonzero(~joined)
        for c in range(0, len(now), 1 << 14):
            part = now[c : c + (1 << 14)]
            labels = _roots(labels, *_close_pairs(tree, low_a[part], high_a[part], low_b[part], high_b[part], bits))
        on = ~few & ~joined
        if depth == 64 or not on.any():
            break
        low_a, high_a, low_b, high_b, differ = low_a[on], high_a[on], low_b[on], high_b[on], differ[on]
        ones = np.concatenate([[0], np.cumsum((tree >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        mid_a, mid_b = high_a - ones[high_a] + ones[low_a], high_b - ones[high_b] + ones[low_b]
        nodes = [
            (low_a, mid_a, low_b, mid_b, differ),
            (mid_a, high_a, mid_b, high_b, differ),
            (low_a, mid_a, mid_b, high_b, differ + 1),
            tuple(x[low_a != low_b] for x in (mid_a, high_a, low_b, mid_b, differ + 1)),
        ]
        low_a, high_a, low_b, high_b, differ = (np.concatenate(x) for x in zip(*nodes))
        alive = (low_a < high_a) & (low_b < high_b) & (differ <= bits)
        low_a, high_a, low_b, high_b, differ = (x[alive] for x in (low_a, high_a, low_b, high_b, differ))
        depth += 1
    return labels


def close_fingerprints(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all `fingerprint` values at most `bits` apart, without listing every pair.

    Two fingerprints at most `bits` apart agree on at least one of `bits + 1` blocks. One trie per block
    starts with that block's bits, so its root levels part the fingerprints into groups that tasks
    search on their own. Each task returns one link for each fingerprint that it joined to a smaller one.
    """
    blocks = bits + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    narrow = min(b - a for a, b in zip(edges, edges[1:]))
    value = F.col("fingerprint")
    turned = [
        F.struct(F.lit(k).alias("block"), (F.shiftleft(value, e) if e == 0 else F.shiftleft(value, e).bitwiseOR(F.shiftrightunsigned(value, 64 - e))).alias("leaf"))
        for k, e in enumerate(edges[:-1])
    ]
    leaves = prints.select("fingerprint").where("fingerprint is not null").distinct().select(F.explode(F.array(*turned)).alias("x")).select("x.*")
    leaves = leaves.withColumn("root", F.shiftrightunsigned("leaf", 64 - narrow))
    leaves = leaves.repartition("block", "root").sortWithinPartitions("block", "root")

    def search(block: np.ndarray, leaf: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((leaf, root, block))
        block, leaf, root = block[order], leaf[order], root[order]
        new = np.flatnonzero((block[1:] != block[:-1]) | (root[1:] != root[:-1])) + 1
        labels = trie_links(leaf, np.concatenate([[0], new, [len(leaf)]]), narrow, bits)
        e = np.array(edges, dtype=np.uint64)[block]
        back = np.where(e == 0, leaf, (leaf >> e) | (leaf << ((np.uint64(64) - e) % np.uint64(64)))).view(np.int64)
        child = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(back[child]), pa.array(back[labels[child]])], names=["a", "b"])

    def run(batches):
        held = [np.zeros(0, dtype=np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            if len(held[0]) > BUFFER:  # all groups but the last are whole
                cut = np.flatnonzero((held[0] != held[0][-1]) | (held[2] != held[2][-1]))
                cut = int(cut[-1]) + 1 if len(cut) else 0
                if cut:
                    yield search(held[0][:cut], held[1][:cut].view(np.uint64), held[2][:cut])
                    held = [h[cut:] for h in held]
        if len(held[0]):
            yield search(held[0], held[1].view(np.uint64), held[2])

    return leaves.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, bits: int = 4, key: str = "doc_id", keep: list[str] | None = None, text: str = "text"
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest key reachable over links of close fingerprints.

    Texts are linked if their fingerprints differ in at most `bits` bits; texts without words have
    fingerprint zero and are linked like any others. A component whose keys are all null has a null id.
    Copies are one fingerprint from the start, so their number does not matter.
    """
    prints = texts.stored(fingerprints(docs, shingle, keep, text))
    groups = connected_components(close_fingerprints(prints, bits)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    named = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(ids, "component").select("fingerprint", "component_id")
    own = [c for c in prints.columns if c.lower() != "component_id"]
    return prints.select(*own).join(named, "fingerprint").select(*own, "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest key; columns stay as they are.

    Rows with the same key (null is one too) are one document.
    """
    groups = near_duplicates(docs.select(key, text), shingle, bits, key, None, text)
    chosen = groups.select(F.col("component_id").alias("chosen")).distinct()
    return docs.join(chosen, docs[key].eqNullSafe(chosen["chosen"]), "left_semi")
