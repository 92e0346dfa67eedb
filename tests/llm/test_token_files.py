"""Stored token ids against the library's own encoding, on small made-up texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from hestia.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    return token_files.read_vocabulary()


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 70_000, 600_000])
def test_blocks_give_their_ids_back_from_any_place(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 5000).astype(np.uint32)
    codes = token_files.Codes(np.bincount(ids, minlength=3))
    assert codes.share.sum() == ((1 << token_files.BITS) if n else 0)
    block = token_files.encode_block(ids, codes)
    assert np.array_equal(token_files.decode_block(block, n, codes), ids)
    for _ in range(5):
        a, b = sorted(rng.integers(0, n + 1, 2))
        assert np.array_equal(token_files.decode_block(block, n, codes, a, b), ids[a:b])
    if n > 5000:
        assert len(block["words"]) < 1.5 * n  # under 12 bits an id
        spoiled = bytearray(block["words"])
        spoiled[len(spoiled) // 2] ^= 1
        with pytest.raises(ValueError):
            token_files.decode_block(block | {"words": bytes(spoiled)}, n, codes)


def test_stored_documents_come_back_in_order(spark, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 500)
    rng = random.Random(3)
    parts = ["word", "Word's", " ", "  ", "\n", "\t", "\x1c", "\x85", "12", "é", "é", " ́", "😀", "!?", "<|endoftext|>", "x" * 80, "Σ", " the"]
    texts = [None, "", "a b", "a b", *("".join(rng.choices(parts, k=rng.choice([1, 5, 300]))) for _ in range(150))]
    rows = [(i * 7 % 200, t, 1) for i, t in enumerate(texts)]
    rows += [(None, "no id", 1), rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(7)
    token_files.write_tokens(docs, vocabulary, str(tmp_path / "some"))
    got = token_files.read_tokens(spark, str(tmp_path / "some")).orderBy("start").collect()
    library = Tokenizer.from_str(vocabulary.decode())
    want = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or ""))]
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == want
    assert [r["start"] for r in got] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()
    flat = [x for _, ids in want for x in ids]
    assert token_files.read_span(spark, str(tmp_path / "some"), 700, 2100).tolist() == flat[700:2100]
    token_files.write_tokens(docs.limit(0), vocabulary, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
    assert token_files.read_span(spark, str(tmp_path / "none"), 0, 9).size == 0
