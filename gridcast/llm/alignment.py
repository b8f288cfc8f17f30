"""Alignment of two tokenizers: which tokens cover the same bytes, and how often each pair of ids meets.

Every text is cut by a byte-level BPE vocabulary (ids `a`) and by a SentencePiece vocabulary (ids `b`). Two
tokens are linked where their bytes overlap. An inverted index has, for each pair of ids and each block of
documents, bitmaps of the documents where they are linked.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.byte_pairs import BytePairs
from gridcast.llm.texts import pieces, share, stored

BLOCK_BYTES = 8 << 20
BLOCK_DOCUMENTS = 1 << 14  # places in a block fit in two bytes
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups string"
POSTINGS = "a int, b int, links long, width int, planes array<binary>"


class Pieces:
    """A SentencePiece vocabulary and the bytes of its ids; its processor is made where it is used."""

    def __init__(self, model: bytes) -> None:
        self.model = model

    def __reduce__(self):
        return Pieces, (self.model,)

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> list[bytes]:
        p = self.processor
        spelled = [p.id_to_piece(i) for i in range(p.vocab_size())]
        return [bytes([int(s[3:5], 16)]) if p.is_byte(i) else s.replace("▁", " ").encode() for i, s in enumerate(spelled)]


def load_pieces(path: str | None = None) -> Pieces:
    """The vocabulary in a SentencePiece model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Pieces(file.read())


class Labels:
    """Decimal ids as bytes, and token lengths, for one vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        digits = np.array([str(i).encode() for i in range(len(tokens))])
        self.digits = digits.view(np.uint8).reshape(len(tokens), -1)
        self.lengths = np.array([len(t) for t in tokens])


def align(a: np.ndarray, b: np.ndarray, edges: np.ndarray, of_a: Labels, of_b: Labels) -> tuple[np.ndarray, ...]:
    """Groups and links of some texts, whose ids follow one another and whose last bytes are at `edges`.

    Returns the number of groups of each text, their description `a1,a2|b1;a3|b2` for all texts end to end with
    the end of each text in it, and the text, a id and b id of each link.
    """
    ends_a, ends_b = np.cumsum(of_a.lengths[a]), np.cumsum(of_b.lengths[b])
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    # Between two neighbouring cuts of either side lie bytes of one token on each: one link.
    cuts = np.union1d(ends_a, ends_b)
    owner = np.searchsorted(edges, cuts)
    link_a, link_b = a[np.searchsorted(ends_a, cuts)], b[np.searchsorted(ends_b, cuts)]

    upto_a, upto_b = np.searchsorted(ends_a, shared) + 1, np.searchsorted(ends_b, shared) + 1
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    at_a = np.arange(len(a)) + np.concatenate([[0], upto_b])[group_a]
    at_b = np.arange(len(b)) + upto_a[group_b]
    width = max(of_a.digits.shape[1], of_b.digits.shape[1])
    letters = np.zeros((len(a) + len(b), width + 1), dtype=np.uint8)
    letters[at_a, : of_a.digits.shape[1]] = of_a.digits[a]
    letters[at_b, : of_b.digits.shape[1]] = of_b.digits[b]
    letters[:, width] = ord(",")
    letters[at_a[upto_a - 1], width] = ord("|")
    letters[at_b[upto_b - 1], width] = ord(";")
    written = letters != 0
    ends = np.cumsum(written.sum(axis=1))[at_b[np.searchsorted(ends_b, edges)]]
    n_groups = np.bincount(np.searchsorted(edges, shared), minlength=len(edges))
    return n_groups, letters[written], ends, owner, link_a, link_b


def bitmaps(keys: np.ndarray, times: np.ndarray, documents: int, ids_b: int) -> pa.RecordBatch:
    """Postings of one block from its links: `keys` combine a, b and the document's place, `times` counts repeats.

    Plane k of a pair marks the documents where the binary number of their links has bit k. A bitmap is kept
    as sorted two-byte places, or as `width` bytes of bits where that is shorter.
    """
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    width = -(-documents // 16) * 2
    pair, place = np.divmod(keys, documents)
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    links = np.add.reduceat(times, first)
    planes = np.frexp(np.maximum.reduceat(times, first))[1]
    row = np.repeat(np.cumsum(planes) - planes, np.diff(np.append(first, len(pair))))  # a pair's first bitmap
    marked = [np.flatnonzero(times >> k & 1) for k in range(planes.max())]
    bitmap = np.concatenate([row[m] + k for k, m in enumerate(marked)])
    order = np.argsort(bitmap, kind="stable")
    bitmap, place = bitmap[order], np.concatenate([place[m] for m in marked])[order]

    sizes = np.bincount(bitmap, minlength=planes.sum())
    dense = 2 * sizes >= width
    lengths = np.where(dense, width, 2 * sizes)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = np.zeros(offsets[-1], dtype=np.uint8)
    sparse = ~dense[bitmap]
    within = np.arange(len(bitmap)) - (np.cumsum(sizes) - sizes)[bitmap]
    data.view("<u2")[(offsets[bitmap] // 2 + within)[sparse]] = place[sparse]
    at, bit = offsets[bitmap[~sparse]] + place[~sparse] // 8, place[~sparse] % 8
    for k in range(8):
        data[at[bit == k]] |= 1 << k

    values = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(planes)).astype(np.int32)), values)
    a, b = np.divmod(pair[first], ids_b)
    ints = [pa.array(c.astype(np.int32)) for c in (a, b)]
    return pa.RecordBatch.from_arrays([*ints, pa.array(links), pa.array(np.full(len(a), width, np.int32)), lists], ["a", "b", "links", "width", "planes"])


def return_scores(postings: pa.Table) -> pa.Table:
    """What the pairs of one block add to its documents: per place the links whose pair is best, and their counts."""
    postings = postings.combine_chunks()
    width = postings["width"][0].as_py()
    lists = postings["planes"].combine_chunks()
    ends = lists.offsets.to_numpy()
    values = lists.values
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int32)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2], dtype=np.uint8)
    pair = np.repeat(np.arange(len(lists)), np.diff(ends))
    bitmap = np.arange(ends[0], ends[-1])
    weight = np.int64(1) << (bitmap - ends[pair])
    count = postings["count"].to_numpy() * 1
    best = postings["best"].to_numpy().astype(np.int64)
    sums = np.zeros((2, width * 8), dtype=np.int64)
    lengths = offsets[bitmap + 1] - offsets[bitmap]
    dense = lengths == width
    for i in np.flatnonzero(dense):
        marks = np.unpackbits(data[offsets[bitmap[i]] : offsets[bitmap[i] + 1]], bitorder="little")
        sums[0] += marks * (weight[i] * best[pair[i]])
        sums[1] += marks * (weight[i] * count[pair[i]])
    sizes = lengths[~dense] // 2
    at = np.repeat(offsets[bitmap[~dense]] - 2 * (np.cumsum(sizes) - sizes), sizes) + 2 * np.arange(sizes.sum())
    place = data[at] + 256 * data[at + 1].astype(np.int64)
    weight, pair = np.repeat(weight[~dense], sizes), np.repeat(pair[~dense], sizes)
    np.add.at(sums[0], place, weight * best[pair])
    np.add.at(sums[1], place, weight * count[pair])
    seen = np.flatnonzero(sums[1])
    block = np.full(len(seen), postings["block"][0].as_py())
    return pa.table({"block": block, "place": seen.astype(np.int32), "n_best": sums[0][seen], "count_sum": sums[1][seen]})


def index_links(docs: DataFrame, pairs: BytePairs, other: Pieces, keep: list[str], digest: bool, text: str) -> DataFrame:
    """Rows of two kinds: one for each document (`place` in its `block`), and the postings of each block (no `place`)."""
    shared_a, shared_b = share(docs.sparkSession, pairs), share(docs.sparkSession, other)
    frame = docs.select(docs[f"`{text}`"].alias("\u0001text"), *[docs[f"`{c}`"] for c in keep])
    kept = T.StructType([T.StructField("kept", T.StructType([frame.schema[c] for c in keep]))])
    schema = T._parse_datatype_string("block long, place int")
    schema = T.StructType([*schema, *kept, *T._parse_datatype_string(COUNTS), *T._parse_datatype_string(POSTINGS)])

    def run(batches):
        a_ids, b_ids = shared_a.value, shared_b.value
        of_a, of_b = Labels(a_ids.tokens), Labels(b_ids.tokens)
        target = None
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            kept_rows = pa.StructArray.from_arrays(batch.columns[1:], fields=list(batch.schema)[1:])
            target = target or _arrow_schema(schema, kept_rows.type)
            at = start = done = 0
            keys, times = [], []
            parts = list(pieces(batch.column(0)))
            for i, piece in enumerate(parts):
                rows, owner, a, b = _describe(piece, a_ids, b_ids, of_a, of_b, digest)
                places = np.arange(at - start, at - start + len(piece), dtype=np.int32)
                yield _filled(target, {"block": np.full(len(piece), block), "place": places, "kept": kept_rows.slice(at, len(piece)), **rows})
                key = (a.astype(np.int64) * len(of_b.lengths) + b) * BLOCK_DOCUMENTS + owner + (at - start)
                key, repeats = np.unique(key, return_counts=True)
                keys.append(key)
                times.append(repeats)
                at += len(piece)
                done += len(piece.data)
                last = i + 1 == len(parts)
                if last or done + len(parts[i + 1].data) > BLOCK_BYTES or at - start + len(parts[i + 1]) > BLOCK_DOCUMENTS:
                    key = np.concatenate(keys)
                    if len(key):
                        pair, place = np.divmod(key, BLOCK_DOCUMENTS)
                        found = bitmaps(pair * (at - start) + place, np.concatenate(times), at - start, len(of_b.lengths))
                        yield _filled(target, {"block": np.full(len(found), block), **dict(zip(found.schema.names, found.columns))})
                    block, start, done, keys, times = block + 1, at, 0, [], []

    return frame.mapInArrow(run, schema)


def _describe(piece, pairs: BytePairs, other: Pieces, of_a: Labels, of_b: Labels, digest: bool):
    """Columns of COUNTS for every text of a piece, and the links as (text, a id, b id)."""
    texts = [piece.text(i) for i in range(len(piece))]
    spelled = [t.decode(errors="replace") for t in texts]
    a = [np.frombuffer(pairs.encode(" " + t), dtype="<u4") if t else np.zeros(0, "<u4") for t in spelled]
    b = other.processor.encode(spelled, num_threads=1)
    same = [
        bool(t) and b"".join(map(pairs.tokens.__getitem__, x.tolist())) == b" " + t == b"".join(map(other.tokens.__getitem__, y)) for t, x, y in zip(texts, a, b)
    ]
    used = np.flatnonzero(same)
    n = np.zeros((4, len(piece)), dtype=np.int64)
    groups = [""] * len(piece)
    if not len(used):
        return {**dict(zip(("n_a", "n_b", "n_groups", "n_links"), n)), "groups": groups}, *[np.zeros(0, np.int64)] * 3
    n[0, used], n[1, used] = [len(a[i]) for i in used], [len(b[i]) for i in used]
    edges = np.cumsum([len(texts[i]) + 1 for i in used])
    flat_b = np.array([y for i in used for y in b[i]], dtype=np.int64)
    n[2, used], letters, ends, owner, link_a, link_b = align(np.concatenate([a[i] for i in used]), flat_b, edges, of_a, of_b)
    n[3, used] = np.bincount(owner, minlength=len(used))
    letters = letters.tobytes()
    for i, start, end in zip(used, [0, *ends[:-1]], ends):
        described = letters[start : end - 1]
        groups[i] = hashlib.sha256(described).hexdigest() if digest else described.decode()
    return {**dict(zip(("n_a", "n_b", "n_groups", "n_links"), n)), "groups": groups}, used[owner], link_a, link_b


def _arrow_schema(schema: T.StructType, kept: pa.DataType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.schema([(f.name, kept if f.name == "kept" else to_arrow_type(f.dataType)) for f in schema])


def _filled(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    """A batch with the given columns and nulls in all others."""
    size = len(columns["block"])
    made = [c if isinstance(c, pa.Array) else pa.nulls(size, f.type) if c is None else pa.array(c, f.type) for f in schema for c in [columns.get(f.name)]]
    return pa.RecordBatch.from_arrays([m.cast(f.type) if m.type != f.type else m for m, f in zip(made, schema)], schema=schema)


def align_tokens(
    docs: DataFrame, pairs: BytePairs, other: Pieces, keep: list[str] | None = None, digest: bool = False, text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """How both vocabularies cut every text, and how often their ids are linked.

    The first result has the columns `keep` (default: all but the text) of every row, with
    - n_a, n_b: tokens; n_groups: runs of tokens between bytes where both sides end; n_links: pairs of
      tokens that overlap
    - groups: `a1,a2|b1;a3|b2,b3`, or its SHA-256 with `digest`
    - n_best: links whose pair is the most frequent for its b, ties included; count_sum: sum of their pairs' counts.
    The second has (a, b, count, best): the links of each pair of ids in all texts.

    A text is read with a space in front, which SentencePiece adds by itself. Null and empty texts, and those
    that a vocabulary doesn't give back byte for byte, have no tokens: zeros and an empty description. Columns
    of `docs` with the name of a result give way to it.
    """
    results = {"n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in results and (keep is not None or c.lower() != text.lower())]
    index = stored(index_links(docs, pairs, other, keep, digest, text))
    postings = index.where("a is not null").select("block", "a", "b", "links", "width", "planes")
    counts = postings.groupBy("a", "b").agg(F.sum("links").alias("count"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = stored(counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")))
    scored = postings.join(counts, ["a", "b"]).select("block", "width", "planes", "count", "best")
    sums = scored.groupBy("block").applyInArrow(return_scores, "block long, place int, n_best long, count_sum long")
    documents = index.where("place is not null").join(sums, ["block", "place"], "left")
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]]
    return documents.select(*[F.col("kept")[c].alias(c) for c in keep], *columns), counts
