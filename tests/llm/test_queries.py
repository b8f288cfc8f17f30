"""The jobs over a folder of tables: checksums and flags that they derive from the operators' results."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np

from gridcast.llm import queries
from gridcast.llm.byte_pairs import load_pairs


def test_token_checksums(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    pairs, rows = load_pairs(), queries.token_ids(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = pairs.encode(texts[row.doc_id])
        assert row.n_tokens == len(np.frombuffer(ids, dtype="<u4"))
        assert row.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_held_out_documents_and_predictions(spark, data_dir):
    for row in queries.quality_scores(spark, os.path.join(data_dir, "sf0.001")).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)
