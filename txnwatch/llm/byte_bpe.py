"""Byte-level BPE for whole batches of texts.

A text is split into pieces by letter, digit, space and symbol runs, and each distinct piece of a
batch is encoded once.  Encoding starts from single bytes.  A segment tree over the byte positions
holds the rank of every pair of neighbouring tokens, so its root names the leftmost pair of lowest
rank.  Merging that pair changes three leaves, each updated along its path to the root.  Short
pieces of equal tree size are merged side by side in arrays; a long piece has a tree of its own.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import Texts, slices, span_hashes
from .tables import corpus_table

#: The file of ranks within a folder of tokenizers.
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Longer pieces get a tree of their own.
LONG_PIECE = 256

_SYMBOL, _LETTER, _NUMBER, _SPACE = range(4)
_NO_PAIR = np.int64(1 << 62)
#: What may follow an apostrophe to make a piece with it.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _character_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            kinds[points[run.start()] : points[run.end() - 1] + 1] = kind
    return kinds


def _expanded(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``starts[i]`` to ``starts[i] + counts[i]`` of every ``i``, one after another."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Vocabulary:
    """Tokens with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @classmethod
    def read(cls, folder: str) -> Vocabulary:
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @cached_property
    def kinds(self) -> np.ndarray:
        return _character_kinds()

    @cached_property
    def single(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every two tokens that make a third when joined, in order, and that token."""
        get = self.ranks.get
        found = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = get(token[:cut]), get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.fromiter(found, np.int64, len(found))
        order = np.argsort(keys)
        return keys[order], np.fromiter(found.values(), np.int64, len(found))[order]

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens by id, where each starts, and its length."""
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        lengths = np.array([len(t) for t in tokens], np.int64)
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths

    @cached_property
    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all tokens' bytes, in order, and the tokens."""
        data, starts, lengths = self.spelled
        ids = np.flatnonzero(lengths)
        hashes = span_hashes(data, starts[ids], (starts + lengths)[ids])
        order = np.argsort(hashes)
        return hashes[order], ids[order]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self.pairs
        wanted = left << 32 | right
        at = np.searchsorted(keys, wanted).clip(0, len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], _NO_PAIR)

    def pieces(self, texts: Texts) -> np.ndarray:
        """First byte of every piece, in order; pieces leave no byte out."""
        data = texts.data
        n_bytes = len(data)
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        first_byte = np.flatnonzero((data & 0xC0) != 0x80)
        n, kind = len(points), self.kinds[points]
        begins = np.zeros(n + 1, bool)  # texts
        begins[np.searchsorted(first_byte, texts.offsets[texts.offsets < n_bytes])] = True
        begins[n] = True
        run = begins.copy()
        run[1:n] |= kind[1:] != kind[:-1]
        blank = points == 0x20
        start = run.copy()
        # A run takes a single blank before it along; other space before it stays apart.
        after_blank = np.flatnonzero(run[1:n] & ~begins[1:n] & blank[:-1]) + 1
        start[after_blank[kind[after_blank] != _SPACE]] = False
        last_space = np.flatnonzero((kind == _SPACE) & run[1:] & ~begins[1:])
        start[last_space] = True
        for mark in np.flatnonzero((points == 0x27) & start[:n]):
            following = "".join(map(chr, points[mark + 1 : mark + 3]))
            for ending in _ENDINGS:
                if following.startswith(ending) and not begins[mark + 1 : mark + 1 + len(ending)].any():
                    start[mark + 1] = False
                    start[mark + 1 + len(ending)] = True
                    break
        return first_byte[np.flatnonzero(start[:n])]

    def _merged_side_by_side(self, tokens: np.ndarray) -> np.ndarray:
        """Merge rows of byte tokens, padded with -1; merged positions become -1."""
        rows, leaves = tokens.shape
        columns = np.arange(leaves)
        after = np.repeat(columns[None, :] + 1, rows, 0)
        before = after - 2
        tree = np.full((rows, 2 * leaves), _NO_PAIR)
        both = (tokens[:, :-1] >= 0) & (tokens[:, 1:] >= 0)
        ranks = np.full((rows, leaves), _NO_PAIR)
        ranks[:, :-1][both] = self.pair_ranks(tokens[:, :-1][both], tokens[:, 1:][both])
        tree[:, leaves:] = np.where(ranks < _NO_PAIR, ranks * leaves + columns, _NO_PAIR)
        for node in range(leaves - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        live = np.arange(rows)
        while True:
            live = live[tree[live, 1] < _NO_PAIR]
            if not len(live):
                return tokens
            rank, at = np.divmod(tree[live, 1], leaves)
            gone = after[live, at]
            following = after[live, gone]
            tokens[live, at], tokens[live, gone] = rank, -1
            after[live, at] = following
            inner = following < leaves
            before[live[inner], following[inner]] = at[inner]
            self._set_leaf(tree, live, gone, np.full(len(live), _NO_PAIR))
            right = np.where(inner, tokens[live, following.clip(0, leaves - 1)], -1)
            self._set_leaf(tree, live, at, self._leaf(rank, right, at, leaves))
            previous = before[live, at]
            row, rank, previous = (x[previous >= 0] for x in (live, rank, previous))
            self._set_leaf(tree, row, previous, self._leaf(tokens[row, previous], rank, previous, leaves))

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        """Rank and place of a pair in one number, so that the smallest is the leftmost."""
        rank = self.pair_ranks(left, right.clip(0))
        return np.where((right >= 0) & (rank < _NO_PAIR), rank * leaves + at, _NO_PAIR)

    @staticmethod
    def _set_leaf(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        size = tree.shape[1] >> 1
        node = at + size
        tree[rows, node] = value
        while size > 1:
            node, size = node >> 1, size >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    @cached_property
    def _pair_table(self) -> dict[int, int]:
        return dict(zip(*(x.tolist() for x in self.pairs), strict=True))

    def _merged_alone(self, piece: bytes) -> list[int]:
        """The tokens of one long piece."""
        rank_of, none = self._pair_table.get, int(_NO_PAIR)
        n = len(piece)
        leaves = 1 << (n - 1).bit_length()
        tokens = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * leaves)

        def leaf(at: int) -> int:
            right = after[at]
            rank = rank_of(tokens[at] << 32 | tokens[right]) if right < n else None
            return none if rank is None else rank * leaves + at

        tree[leaves : leaves + n] = map(leaf, range(n))
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], leaves)
            gone = after[at]
            tokens[at], tokens[gone] = rank, -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            for place in (gone, at, before[at]):
                if place >= 0:
                    node = place + leaves
                    tree[node] = leaf(place) if place != gone else none
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [t for t in tokens if t >= 0]

    def _encoded_pieces(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct pieces, one after another, and how many each piece has."""
        keys, ids = self.whole
        at = np.searchsorted(keys, hashes).clip(0, len(keys) - 1)
        known = keys[at] == hashes
        counts = known.astype(np.int64)
        parts = [(np.flatnonzero(known), ids[at[known]])]
        lengths = ends - starts
        rest = np.flatnonzero(~known)
        for piece in rest[lengths[rest] > LONG_PIECE]:
            tokens = self._merged_alone(data[starts[piece] : ends[piece]].tobytes())
            counts[piece] = len(tokens)
            parts.append((np.full(len(tokens), piece), np.array(tokens, np.int64)))
        leaves = 2
        while leaves <= LONG_PIECE:
            same = rest[(lengths[rest] <= leaves) & (lengths[rest] > (leaves >> 1 if leaves > 2 else 0))]
            for group in np.array_split(same, len(same) * leaves // (1 << 20) + 1):
                place = starts[group][:, None] + np.arange(leaves)
                within = place < ends[group][:, None]
                tokens = np.where(within, self.single[data[place.clip(0, len(data) - 1)]], -1)
                tokens = self._merged_side_by_side(tokens)
                counts[group] = (tokens >= 0).sum(1)
                parts.append((np.repeat(group, counts[group]), tokens[tokens >= 0]))
            leaves *= 2
        owner, tokens = (np.concatenate(x) for x in zip(*parts, strict=True))
        return tokens[np.argsort(owner, kind="stable")], counts

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts and, per text, the index of its first one."""
        if not len(texts.data):
            return np.empty(0, np.int64), np.zeros(len(texts.offsets), np.int64)
        starts = self.pieces(texts)
        ends = np.append(starts[1:], len(texts.data))
        hashes, first, which = np.unique(span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        tokens, counts = self._encoded_pieces(texts.data, starts[first], ends[first], hashes)
        ids = tokens[_expanded((np.cumsum(counts) - counts)[which], counts[which])]
        before = np.concatenate([[0], np.cumsum(counts[which])])
        return ids, before[np.searchsorted(starts, texts.offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        data, starts, lengths = self.spelled
        return data[_expanded(starts[ids], lengths[ids])].tobytes()


def _sent(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    return spark.sparkContext.broadcast(vocabulary)  # some 50,000 short byte strings, whatever the corpus


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``token_ids``: the whole text's token ids, empty for a null or empty text.

    Special tokens are not recognised; their strings are ordinary text.  All other columns stay,
    save one that is already called ``token_ids``.
    """
    sent = _sent(docs.sparkSession, vocabulary)
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                ids, bounds = sent.value.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                part = batch.slice(texts.first, texts.last - texts.first)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "token_ids"])

    schema = docs.select("*", F.array().cast("array<int>").alias("token_ids")).schema
    return docs.mapInArrow(encode, schema)


def with_decoded_text(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its ``token_ids``, empty where these are null."""
    sent = _sent(encoded.sparkSession, vocabulary)
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [sent.value.decode(ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int64))
                     for ids in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(decode, encoded.select("*", F.lit(b"").alias("decoded")).schema)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(ids.values.to_numpy().astype("<u4").tobytes()).hexdigest()
                   for ids in batch["token_ids"]]
        counts = pc.list_value_length(batch["token_ids"]).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], counts, pa.array(digests, pa.string()), batch["decoded_sha256"]],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every stored document encoded and decoded: number of tokens, and SHA-256 of the ids (as
    little-endian 32-bit numbers) and of the decoded bytes.  The ranks are read from
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    vocabulary = Vocabulary.read(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    decoded = with_decoded_text(with_token_ids(docs, vocabulary).drop("text"), vocabulary)
    hashed = decoded.select("doc_id", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))
    return hashed.mapInArrow(_id_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
