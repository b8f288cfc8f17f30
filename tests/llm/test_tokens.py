"""Tokenizer jobs against the tokenizer libraries and plain loops."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridcast.llm import alignment
from gridcast.llm.alignment import align_tokens, load_pieces
from gridcast.llm.byte_pairs import decode_ids, encode_texts, load_pairs

# Made up for the tests: marks, endings, white space, scripts, new and unassigned characters.
ODD = ["It's  we'll 'Stop", " \n\n x\t y  ", "a<|endoftext|> b <|endoftext|>", "<s>x</s><unk>", "日本語の文 ñandú 😀👍🏽", "՘ ꟜᲉx \U000323b0", "a▁b", "tab\x00nul", "x" * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts(spark, rows):
    made = [(i, t, "own") for i, t in enumerate([r[1] for r in rows] + ODD + ODD[:3])]
    return spark.createDataFrame(made, "doc_id long, text string, ids string").repartition(3).persist()


def test_encoding_equals_the_library_and_decodes_back(texts, library):
    pairs = load_pairs()
    encoded = encode_texts(texts, pairs, keep=["doc_id", "text", "ids"])
    for row in encoded.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == expected, row.text
    back = {r.doc_id: r.text for r in decode_ids(encoded.drop("text"), pairs).collect()}
    assert back == {r.doc_id: r.text or "" for r in texts.collect()}


def plain_alignment(texts, library, pieces):
    """Ids and links of every text, from the libraries and one loop over bytes."""
    library.encode_special_tokens = True
    processor, found = pieces.processor, {}
    spelled = load_pairs(plain=True).tokens
    for i, text in texts:
        a, b = (library.encode(" " + text, add_special_tokens=False).ids, processor.encode(text)) if text else ([], [])
        owners = [[k for k, t in enumerate(ids) for _ in tokens[t]] for ids, tokens in ((a, spelled), (b, pieces.tokens))]
        if b"".join(pieces.tokens[t] for t in b) != (" " + text if text else "").encode():
            a, b, owners = [], [], [[], []]
        links = sorted(set(zip(*owners)))
        ends = [{n for n, k in enumerate(o, 1) if n == len(o) or o[n] != k} for o in owners]
        groups, at = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(o[at:end]))) for ids, o in zip((a, b), owners)))
            at = end
        found[i] = (a, b, [(a[x], b[y]) for x, y in links], ";".join(groups))
    library.encode_special_tokens = False
    return found


@pytest.mark.parametrize("block", [500, alignment.BLOCK_BYTES])
def test_alignment_equals_a_loop_over_bytes(texts, library, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(alignment, "pieces", lambda column: PIECES(column, min(block, 5000)))
    pieces = load_pieces()
    expected = plain_alignment([(r.doc_id, r.text or "") for r in texts.collect()], library, pieces)
    count = Counter(pair for _, _, links, _ in expected.values() for pair in links)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    documents, pairs = align_tokens(texts.withColumnRenamed("ids", "groups"), load_pairs(plain=True), pieces)
    assert documents.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    for row in documents.collect():
        a, b, links, groups = expected.pop(row.doc_id)
        assert tuple(row)[1:6] == (len(a), len(b), groups.count("|"), len(links), groups), row
        assert row.n_best == sum(count[p] == most[p[1]] for p in links)
        assert row.count_sum == sum(count[p] for p in links)
    assert not expected
    assert {(r.a, r.b): (r["count"], r.best) for r in pairs.collect()} == {p: (n, n == most[p[1]]) for p, n in count.items()}


PIECES = alignment.pieces


def test_no_rows(none):
    documents, pairs = align_tokens(none, load_pairs(plain=True), load_pieces())
    assert documents.count() == pairs.count() == encode_texts(none, load_pairs()).count() == 0
