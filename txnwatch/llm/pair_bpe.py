"""Byte-level BPE with an index from each token pair to all its places.

Texts are cut into pieces by letter, digit, space and symbol runs.  A task gathers the pieces of its
texts until a block is full, and merges all pieces of the block that it has not met yet together:
an index maps every pair that has a rank to the places where it stands.  Ranks are applied in
ascending order.  Each merge visits only the places listed for its pair, and adds the two pairs
that it makes to their own lists.

Merges are read from a JSON file with a vocabulary, ranked merges and added tokens.  An added token is
recognised anywhere in a text and is never cut.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table

#: The file of merges within a folder of tokenizers.
MERGES_FILE = "byte_bpe_50k.json"
#: Pieces of one block, and merged pieces that a task remembers for its next blocks.
BLOCK_PIECES = 1 << 17
KEPT_PIECES = 1 << 18
#: Longer pieces are merged, but not remembered.
KEPT_CHARS = 64

#: Texts from this number of characters are cut into pieces step by step.
LONG_TEXT = 1 << 18
#: Lists of fewer places are merged one by one.
SHORT_LIST = 48

_PIECE = (
    r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file: itself where it is a visible
    Latin-1 character, else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {chr(256 + at): b for at, b in enumerate(hidden)}


def read_merges(path: str) -> dict:
    """The tokenizer as plain values: ``pairs`` of two token ids in one number, in order; the ``ranks`` of
    their merges, also by pair (``rank_of``); the ids that each merge takes and makes, by rank (``merges``); the ``single`` ids of
    the 256 bytes; the ``spelled`` bytes of every id; and the ids of ``added`` tokens.

    A pair must rank behind the merges that make its two tokens, as it does in every trained file;
    otherwise ascending order would not be the order of the merges, and a ValueError says so.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, ids = _byte_letters(), content["model"]["vocab"]
    spelled = {number: bytes(map(letters.__getitem__, token)) for token, number in ids.items()}
    merges, made = [], set()
    for rank, (left, right) in enumerate(content["model"]["merges"]):
        if any(len(token) > 1 and token not in made for token in (left, right)) or left + right in made:
            raise ValueError(f"merge {rank} of {path} comes before a merge that it builds on")
        made.add(left + right)
        merges.append((ids[left], ids[right], ids[left + right]))
    pairs = np.array([left << 32 | right for left, right, _ in merges], np.int64)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    single = {byte: ids[letter] for letter, byte in letters.items()}
    return {
        "pairs": np.sort(pairs), "ranks": np.argsort(pairs), "merges": merges, "added": added,
        "rank_of": {pair: rank for rank, pair in enumerate(pairs.tolist())},
        "single": np.array([single[b] for b in range(256)]),
        "spelled": spelled | {number: token.encode() for token, number in added.items()},
    }


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places whose pairs may overlap, those that are merged from left to right."""
    at = np.sort(at)
    new_run = np.ones(len(at), bool)
    new_run[1:] = after[at[:-1]] != at[1:]
    within = np.arange(len(at)) - np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
    return at[within % 2 == 0]


def merged_pieces(pieces: list[str], tokenizer: dict) -> list[bytes]:
    """The token ids of every piece, as 32-bit numbers."""
    pairs, ranks, merges = tokenizer["pairs"], tokenizer["ranks"], tokenizer["merges"]
    data = [piece.encode() for piece in pieces]
    lengths = np.array([len(d) for d in data], np.int64)
    ends = np.cumsum(lengths + 1) - 1
    tokens = np.full(int((lengths + 1).sum()) + 1, -1)  # -1 ends a piece, and no pair reaches across it
    inside = np.ones(len(tokens), bool)
    inside[ends], inside[-1] = False, False
    tokens[inside] = tokenizer["single"][np.frombuffer(b"".join(data), np.uint8)]
    after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
    places: dict[int, list[int]] = {}
    active: list[int] = []

    def list_pairs(at: np.ndarray) -> None:
        """Add the pairs that start at these places to the lists of their ranks."""
        wanted = tokens[at] << 32 | tokens[after[at]]
        found = np.searchsorted(pairs, wanted)
        found[found == len(pairs)] = 0
        known = np.flatnonzero(pairs[found] == wanted)
        if not len(known):
            return
        rank = ranks[found[known]]
        order = np.argsort(rank, kind="stable")
        rank, at = rank[order], at[known[order]].tolist()
        starts = np.flatnonzero(np.diff(rank, prepend=-1))
        for r, a, b in zip(rank[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)], strict=True):
            if r in places:
                places[r] += at[a:b]
            else:
                places[r] = at[a:b]
                heapq.heappush(active, r)

    def merge_each(at: list[int], left: int, right: int, joined: int) -> None:
        """Merge a short list place by place, which costs less than whole arrays do."""
        for place in sorted(at) if left == right else at:
            gone = next_to[place]
            if token[place] != left or token[gone] != right:  # an earlier merge has taken one
                continue
            following, previous = next_to[gone], previous_to[place]
            token[place], token[gone] = joined, -2
            next_to[place], previous_to[following] = following, place
            for start, pair in ((place, joined << 32 | token[following]), (previous, token[previous] << 32 | joined)):
                rank = rank_of.get(pair)
                if rank is None:
                    continue
                if rank in places:
                    places[rank].append(start)
                else:
                    places[rank] = [start]
                    heapq.heappush(active, rank)

    token, next_to, previous_to, rank_of = memoryview(tokens), memoryview(after), memoryview(before), tokenizer["rank_of"]
    list_pairs(np.arange(len(tokens) - 1))
    while active:
        rank = heapq.heappop(active)
        left, right, joined = merges[rank]
        listed = places.pop(rank)
        if len(listed) < SHORT_LIST:
            merge_each(listed, left, right, joined)
            continue
        at = np.array(listed)
        at = at[(tokens[at] == left) & (tokens[after[at]] == right)]  # earlier merges may have taken one
        if left == right:
            at = _apart(at, after)
        gone = after[at]
        tokens[at], tokens[gone] = joined, -2
        following = after[gone]
        after[at], before[following] = following, at
        previous = before[at]
        # Two new tokens side by side are one pair, which the left one lists.
        list_pairs(np.concatenate([at, previous[(tokens[previous] >= 0) & (tokens[previous] != joined)]]))
    left = np.flatnonzero(tokens >= 0)
    bounds = (4 * np.searchsorted(left, [0, *ends])).tolist()
    ids = tokens[left].astype(np.int32).tobytes()
    return [ids[a:b] for a, b in pairwise(bounds)]


class _Encoder:
    """Encodes the texts of a task, remembering the pieces it has merged."""

    def __init__(self, tokenizer: dict) -> None:
        self.tokenizer = tokenizer
        self.added = {token: np.int32(number).tobytes() for token, number in tokenizer["added"].items()}
        self.known = dict(self.added)
        added = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        self.piece = regex.compile(_PIECE)
        self.parts = regex.compile(f"({added})") if added else None

    def _pieces(self, text: str) -> Iterator[str]:
        parts = self.parts.split(text) if self.parts else [text]
        # Every second part is an added token.
        return chain.from_iterable([part] if at % 2 else self._cut(part) for at, part in enumerate(parts))

    def _cut(self, part: str) -> Iterable[str]:
        """The pieces of a text at once, or one after the other where they would take much memory."""
        return self.piece.findall(part) if len(part) < LONG_TEXT else map(itemgetter(0), self.piece.finditer(part))

    def _blocks(self, texts: list[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
        """Rows with their pieces, in blocks; a long text is spread over several."""
        held, size = [], 0
        for row, text in enumerate(texts):
            pieces = self._pieces(text or "")
            while part := list(islice(pieces, BLOCK_PIECES - size)):
                held.append((row, part))
                size += len(part)
                if size == BLOCK_PIECES:
                    yield held
                    held, size = [], 0
        yield held

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of every text."""
        out = [bytearray() for _ in texts]
        for block in self._blocks(texts):
            new = list(set().union(*(pieces for _, pieces in block)).difference(self.known))
            self.known.update(zip(new, merged_pieces(new, self.tokenizer), strict=True))
            for row, pieces in block:
                out[row] += b"".join(map(self.known.__getitem__, pieces))
            if len(self.known) > KEPT_PIECES:
                self.known = dict(self.added)
            for piece in new:
                if len(piece) > KEPT_CHARS:
                    self.known.pop(piece, None)
        return [np.frombuffer(ids, np.int32) for ids in out]


def _sent(spark: SparkSession, values: dict) -> Broadcast:
    return spark.sparkContext.broadcast(values)  # at most one vocabulary, whatever the corpus


def with_token_ids(docs: DataFrame, tokenizer: dict) -> DataFrame:
    """``docs`` with ``token_ids``: the whole text's token ids, empty for a null or empty text.

    ``tokenizer`` comes from ``read_merges``.  Added tokens are recognised inside texts.  All rows
    and other columns stay, save one that is already called ``token_ids``.
    """
    sent = _sent(docs.sparkSession, tokenizer)
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(sent.value)
        for batch in batches:
            ids = encoder.encode(batch["text"].cast(pa.string()).to_pylist())
            bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int32), *ids])
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "token_ids"])

    return docs.mapInArrow(encode, docs.select("*", F.array().cast("array<int>").alias("token_ids")).schema)


def with_decoded_text(encoded: DataFrame, tokenizer: dict) -> DataFrame:
    """``encoded`` with ``decoded``: the text of its ``token_ids``, empty where these are null.

    Bytes that are no UTF-8, as in a cut list of ids, become U+FFFD.  All other columns stay, save one
    that is already called ``decoded``.
    """
    sent = _sent(encoded.sparkSession, tokenizer["spelled"])
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = sent.value
        for batch in batches:
            texts = [
                b"".join(map(spelled.__getitem__, ids.values.to_pylist() if ids.is_valid else ())).decode("utf-8", "replace")
                for ids in batch["token_ids"]
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(decode, encoded.select("*", F.lit("").alias("decoded")).schema)


def document_merged_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every stored document encoded and decoded: number of tokens, and SHA-256 of the ids (as decimal
    numbers joined by commas) and of the decoded text.  The merges are read from ``tokenizer_dir``, by
    default the folder that TOKENIZER_DIR names."""
    tokenizer = read_merges(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MERGES_FILE))
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = with_decoded_text(with_token_ids(docs, tokenizer).drop("text"), tokenizer)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
