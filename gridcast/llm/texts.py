"""Text columns as NumPy byte arrays inside Arrow tasks, and tables stored between steps.

Texts travel to Python as Arrow batches. A batch is worked through in pieces of about a megabyte, so
the arrays built per byte or per word stay small however many rows a batch has; a longer text is a
piece of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridcast.session import checkpoint_dir

PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Word bytes: everything but the space and the control characters from tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def stored(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read back.

    Later steps then start from files that every executor can reach, so a lost executor costs no
    recomputation and values drawn or numbered once stay as they are.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE) | np.uint64(1)


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __reduce__(self):
        """Travel to the tasks empty: they make the powers that they need."""
        return Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * PIECE_BYTES)
            base = 0xD1342543DE82EF95
            steps = np.full(size, base, dtype=np.uint64)
            back = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up[:n], self.down[:n]


POWERS = Powers()


@dataclass
class Piece:
    """Some consecutive texts of a batch: their bytes end to end, and where each begins."""

    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def prefix_sums(self) -> np.ndarray:
        """Running polynomial sums; `span_hashes` turns them into the hash of any span."""
        up, _ = POWERS.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[self.data] * up[: len(self.data)], out=sums[1:])
        return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start up to its end."""
    _, down = POWERS.upto(len(sums))
    h = (sums[ends] - sums[starts]) * down[starts]
    return mixed(h + (ends - starts).astype(np.uint64) * BASE)


@dataclass
class Words:
    """The words of a piece: byte spans, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than there are texts

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words_of(piece: Piece, in_word: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of the bytes that `in_word` marks, never across two texts."""
    inside = in_word[piece.data]
    opens = np.zeros(len(inside) + 1, dtype=bool)
    opens[:-1] = inside
    opens[1:-1] &= ~inside[:-1]
    edges = piece.offsets[:-1][np.diff(piece.offsets) > 0]
    opens[edges] = inside[edges]
    closes = np.zeros(len(inside) + 1, dtype=bool)
    closes[1:] = inside
    closes[1:-1] &= ~inside[1:] | opens[1:-1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes), np.searchsorted(starts, piece.offsets))


def as_bytes(column: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Texts as UTF-8 bytes; a null text becomes an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def pieces(column: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of a column in order, `size` bytes or one longer text at a time."""
    texts = as_bytes(column)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield Piece(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def _same(a: str, b: str) -> bool:
    return a.lower() == b.lower()


def annotate(
    docs: DataFrame,
    work: Callable[[Piece], dict[str, list | np.ndarray]],
    results: str,
    text: str = "text",
    keep: list[str] | None = None,
    size: int = PIECE_BYTES,
) -> DataFrame:
    """Columns `keep` of every row, with the columns that `work` computes from its text, `size` bytes of text at a time.

    `keep` defaults to all columns but the text. `results` is the schema of the new columns; an input
    column with the name of a new one gives way to it.
    """
    new = T._parse_datatype_string(results)
    kept = [c for c in (keep if keep is not None else docs.columns) if not any(_same(c, f.name) for f in new)]
    if keep is None:
        kept = [c for c in kept if not _same(c, text)]
    frame = docs.select(*[docs[f"`{c}`"] for c in kept], docs[f"`{text}`"].alias("\u0001text"))
    schema = T.StructType([frame.schema[c] for c in kept] + list(new))
    types = _arrow_types(new)

    def run(batches):
        for batch in batches:
            parts = [work(piece) for piece in pieces(batch.column(len(kept)), size)]
            columns = [batch.column(i) for i in range(len(kept))]
            for name, kind in types:
                columns.append(pa.chunked_array([pa.array(p[name], type=kind) for p in parts], kind).combine_chunks())
            yield pa.RecordBatch.from_arrays([_flat(c) for c in columns], names=schema.names)

    return frame.mapInArrow(run, schema)


def _flat(column):
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _arrow_types(schema: T.StructType) -> list[tuple[str, pa.DataType]]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [(f.name, to_arrow_type(f.dataType)) for f in schema]


def keep_rows(docs: DataFrame, wanted: Callable[[Piece], np.ndarray], text: str = "text", size: int = PIECE_BYTES) -> DataFrame:
    """The rows whose texts `wanted` marks, with the columns of `docs` and no others."""
    at = [c.lower() for c in docs.columns].index(text.lower())

    def run(batches):
        for batch in batches:
            marks = [wanted(piece) for piece in pieces(batch.column(at), size)]
            yield batch.filter(pa.array(np.concatenate(marks or [np.zeros(0, dtype=bool)])))

    return docs.mapInArrow(run, docs.schema)


def share(spark: SparkSession, value):
    """A broadcast of a value whose size the caller has bounded."""
    return spark.sparkContext.broadcast(value)
