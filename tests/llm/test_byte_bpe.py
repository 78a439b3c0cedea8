"""Byte-level BPE against the tokenizer library, and its round trip."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from txnwatch.llm.byte_bpe import Vocabulary, with_decoded_text, with_token_ids

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(os.environ["TOKENIZER_DIR"])


def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(1)
    letters = list("aabcs tdl'' \n\t0129.,!é漢　🙂revm")
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(500)]
    texts += [None, "", " ", "a" * 3000, "ab" * 700 + " " * 600 + "x", "it's they're 'll' ''s 's's", "<|endoftext|>", "\x85 \x1c"]
    for length in (1024, 2048, 4096):  # Thue-Morse words and their mirror images, which simple hashes confuse
        word = "".join("ab"[i.bit_count() % 2] for i in range(length))
        texts.append(f"{word} {word.translate(str.maketrans('ab', 'ba'))}")
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    for row in with_decoded_text(with_token_ids(docs, vocabulary), vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text), text[:60]
        assert bytes(row.decoded).decode() == text
    assert with_token_ids(docs.limit(0), vocabulary).count() == 0
