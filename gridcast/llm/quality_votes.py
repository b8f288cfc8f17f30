"""Quality scores by the votes of the most similar labelled texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import texts

# Characters by kind; a term is a run of three kinds, a distance between equal words, or a hashed word.
KINDS = 10
OTHER, LETTER, CAPITAL, DIGIT, SPACE, BREAK, STOP, SHOUT, SYMBOL, BAR = range(KINDS)
KIND = np.full(256, OTHER, dtype=np.int32)
KIND[97:123], KIND[65:91], KIND[48:58] = LETTER, CAPITAL, DIGIT
KIND[128:] = LETTER
KIND[[9, 11, 12, 13, 32]], KIND[10] = SPACE, BREAK
KIND[list(b".,;:'-()")], KIND[list(b"!?")] = STOP, SHOUT
KIND[list(b"#*$%&@^~`+=_")], KIND[list(b"|<>/\\[]{}")] = SYMBOL, BAR
BACK = 8  # a word equal to one of the last few is a term for its distance
FORMS = KINDS**3 + BACK
WORDS = 1024  # places that words are hashed to
TERMS = FORMS + WORDS


def term_shares(piece: texts.Piece) -> np.ndarray:
    """Square roots of each term's share of a text, one row per text."""
    n = len(piece)
    kind = KIND[piece.data]
    runs = kind[:-2] * KINDS**2 + kind[1:-1] * KINDS + kind[2:]
    owner = np.repeat(np.arange(n), np.diff(piece.offsets))
    inside = owner[:-2] == owner[2:]
    counts = np.bincount(owner[:-2][inside] * TERMS + runs[inside], minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    words = texts.words_of(piece)
    hashes, speaker = texts.span_hashes(piece.prefix_sums(), words.starts, words.ends), words.owners()
    for k in range(1, BACK + 1):
        again = speaker[k:][(hashes[k:] == hashes[:-k]) & (speaker[k:] == speaker[:-k])]
        shares[:, KINDS**3 + k - 1] = np.bincount(again, minlength=n) / np.maximum(words.counts(), 1)
    lower = texts.Piece(texts.LOWER[piece.data], piece.offsets)
    place = (texts.span_hashes(lower.prefix_sums(), words.starts, words.ends) % np.uint64(WORDS)).astype(np.int64)
    found = np.bincount(speaker * WORDS + place, minlength=n * WORDS).reshape(n, WORDS)
    shares[:, FORMS:] = found / np.maximum(words.counts(), 1)[:, None]
    return np.sqrt(shares)


@dataclass
class LabelledVectors:
    """Latent-semantic vectors of the labelled texts, and the map that takes terms to them."""

    weights: np.ndarray  # of terms
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled texts x dimensions, of length 1
    labels: np.ndarray
    prior: float

    def project(self, shares: np.ndarray) -> np.ndarray:
        latent = (shares * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, shares: np.ndarray, neighbours: int, sharpness: float) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled texts."""
        nearest = min(neighbours, len(self.labels))
        if not nearest:
            return np.full(len(shares), self.prior)
        cosines = self.project(shares) @ self.vectors.T
        top = np.argpartition(cosines, len(self.labels) - nearest, axis=1)[:, -nearest:]
        votes = np.maximum(np.take_along_axis(cosines, top, axis=1).astype(np.float64), 0) ** sharpness
        total = votes.sum(axis=1)
        return np.where(total > 0, np.minimum((votes * self.labels[top]).sum(axis=1) / np.maximum(total, 1e-30), 1), self.prior)


def fit_votes(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", sample: int = 4096,
    dimensions: int = 32, text: str = "text",
) -> LabelledVectors:
    """Latent-semantic vectors of at most `sample` labelled texts (those with the smallest key hashes).

    The bound keeps what is sent to every task under a few megabytes. Rows of `labels` with a null key or
    label are not used.
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("mark"))
    chosen = chosen.orderBy(F.xxhash64(F.col(key).cast("string")), key, "mark").limit(sample)
    found = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("mark", "text")
    rows = texts.annotate(found, _packed_shares, "shares binary").toArrow()
    marks = np.array(rows.column("mark").to_pylist(), dtype=np.float64)
    shares = np.frombuffer(b"".join(rows.column("shares").to_pylist()), dtype=np.float32).reshape(-1, TERMS)
    order = np.lexsort((marks, *shares[:, :8].T)) if len(marks) else np.zeros(0, dtype=int)
    marks, shares = marks[order], shares[order]
    weights = (np.log((1 + len(marks)) / (1 + (shares > 0).sum(axis=0))) + 1).astype(np.float32)
    weighted = shares * weights
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions])
    model = LabelledVectors(weights, axes, np.zeros((0, dimensions), np.float32), marks, float(marks.mean()) if len(marks) else 0.5)
    model.vectors = model.project(shares)
    return model


def _blocks(piece: texts.Piece, rows: int = 256):
    """The piece, a few hundred texts at a time: a text's terms take more room than a short text."""
    for a in range(0, len(piece), rows):
        b = min(a + rows, len(piece))
        yield texts.Piece(piece.data[piece.offsets[a] : piece.offsets[b]], piece.offsets[a : b + 1] - piece.offsets[a])


def _packed_shares(piece: texts.Piece) -> dict[str, list[bytes]]:
    return {"shares": [row.tobytes() for part in _blocks(piece) for row in term_shares(part)]}


def _scores(model, neighbours: int, sharpness: float):
    return lambda piece: np.concatenate([model.value.score(term_shares(x), neighbours, sharpness) for x in _blocks(piece)])


def score_quality(
    docs: DataFrame, model: LabelledVectors, neighbours: int = 25, sharpness: float = 8.0,
    keep: list[str] | None = None, text: str = "text",
) -> DataFrame:
    """Add `score`, 0 to 1: how likely a whole text has label 1, by its nearest labelled texts.

    Every text is compared with every labelled vector by exact cosine products, block by block; the
    nearest vote with weights that grow with their similarity. A null or empty text is like none of
    them and gets the labelled share of label 1. Keeps the columns `keep` (default: all but the text).
    """
    score = _scores(texts.share(docs.sparkSession, model), neighbours, sharpness)
    return texts.annotate(docs, lambda piece: {"score": score(piece)}, "score double", text, keep)


def keep_quality(
    docs: DataFrame, model: LabelledVectors, least: float = 0.7, neighbours: int = 25, sharpness: float = 8.0, text: str = "text"
) -> DataFrame:
    """The rows of `docs` whose texts score `least` or more; columns stay as they are."""
    score = _scores(texts.share(docs.sparkSession, model), neighbours, sharpness)
    return texts.keep_rows(docs, lambda piece: score(piece) >= least, text)
