"""BPE over a pair index against the tokenizer library, and its round trip."""

from __future__ import annotations

import hashlib
import json
import os
import random

import pytest
import tokenizers

from txnwatch.llm import pair_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pair_bpe.MERGES_FILE)


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(path)


def odd_texts():
    rng = random.Random(1)
    letters = list("aabcs tdl'' \n\t0129.,!é漢　🙂revm")
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(400)]
    texts += [None, "", " ", "a" * 3001, "ab" * 700 + " " * 601 + "x", "it's they're 'll' ''s 's's", "\x85 \x1c\x00"]
    return [*texts, "end <|endoftext|> of<|endoftext|><|endoftext|>", "<|endoftext|", *texts[:9]]


def test_ids_equal_the_library_and_decode_to_the_text(spark, path, library):
    texts, tokenizer = odd_texts(), pair_bpe.read_merges(path)
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = pair_bpe.with_decoded_text(pair_bpe.with_token_ids(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode(text, add_special_tokens=False).ids, text[:60]
        assert row.decoded == text == library.decode(row.token_ids, skip_special_tokens=False)
    cut = spark.createDataFrame([([tokenizer["single"].tolist()[0xE6]], 1), (None, 2)], "token_ids array<int>, n int")
    assert [r.decoded for r in pair_bpe.with_decoded_text(cut, tokenizer).collect()] == ["�", ""]
    assert pair_bpe.with_token_ids(docs.limit(0), tokenizer).count() == 0


def test_blocks_and_forgotten_pieces_change_nothing(path, library, monkeypatch):
    monkeypatch.setattr(pair_bpe, "BLOCK_PIECES", 7)
    monkeypatch.setattr(pair_bpe, "KEPT_PIECES", 20)
    texts = odd_texts()
    ids = pair_bpe._Encoder(pair_bpe.read_merges(path)).encode(texts)
    for text, found in zip(texts, ids, strict=True):
        assert list(found) == library.encode(text or "", add_special_tokens=False).ids


def test_every_character_is_cut_as_by_the_library(path, library):
    encoder = pair_bpe._Encoder(pair_bpe.read_merges(path))
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = ["".join(f"a{chr(c)} {chr(c)}1{chr(c)}." for c in points[at : at + 4096]) for at in range(0, len(points), 4096)]
    for ids, found in zip(encoder.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert list(ids) == found.ids


def test_merges_out_of_order_are_refused(tmp_path):
    vocab = {chr(c): c for c in range(33, 127)} | {"ab": 200, "abc": 201}
    path = tmp_path / "merges.json"
    path.write_text(json.dumps({"model": {"vocab": vocab, "merges": [["ab", "c"], ["a", "b"]]}, "added_tokens": []}))
    with pytest.raises(ValueError, match="comes before"):
        pair_bpe.read_merges(str(path))


def test_stored_documents_have_the_library_digests(spark, scratch_dir, library):
    texts = odd_texts()[-20:]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for row in pair_bpe.document_merged_tokens(spark, scratch_dir).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
