"""Document quality from a linear-chain conditional random field over lines.

Every line with a word is good or bad.  Its own measures and those of the lines beside it say how
likely each is, and two more weights say how readily good and bad lines follow each other.  The
forward-backward algorithm turns these into a probability for every line, and their mean, weighted
by line length, is the document's.  A last map of two weights sets that mean against the labels,
so that a score is a probability.

Training uses the labels of a bounded sample of documents; every line takes its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import Texts, slices, span_hashes, word_spans
from .tables import corpus_table

#: Labelled documents that training reads at most.
TRAINING_DOCUMENTS = 4000
#: Training cuts longer documents into chains of this many lines.
CHAIN = 64
THRESHOLD = 0.7

_CLASSES = np.stack([
    np.isin(np.arange(256), list(b"#*$%&|<>{}[]=\\^~_")),
    np.isin(np.arange(256), list(b"!?")),
    np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1))),
    np.isin(np.arange(256), list(b"0123456789")),
    np.isin(np.arange(256), list(b".,;:")),
])
N_MEASURES = len(_CLASSES) + 7


def line_measures(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line with a word, the lines' lengths in bytes, and per text the index of
    its first such line."""
    data, n = texts.data, len(texts.data)
    starts, ends, _ = word_spans(texts)
    if not len(starts):
        return np.empty((0, 3 * N_MEASURES)), np.empty(0), np.zeros(len(texts.offsets), np.int64)
    cuts = np.unique(np.concatenate([texts.offsets[texts.offsets < n], np.flatnonzero(data == 10) + 1]))
    first = np.searchsorted(starts, np.append(cuts[cuts < n], n))
    kept = np.flatnonzero(np.diff(first))
    line, first = cuts[kept], np.append(first[kept], len(starts))
    words = np.diff(first).astype(float)
    stop = ends[first[1:] - 1]
    length = (stop - starts[first[:-1]]).astype(float)
    per_line = lambda flags: np.add.reduceat(flags.astype(np.int32), first[:-1])
    columns = []
    for flags in _CLASSES:
        total = np.concatenate([[0], np.cumsum(flags[data], dtype=np.int64)])
        columns.append((total[stop] - total[line]) / words)
    hashes = span_hashes(data, starts, ends)
    for back in (1, 2):
        same = np.zeros(len(hashes), bool)
        same[back:] = hashes[back:] == hashes[:-back]
        columns.append(per_line(same) / words)
    bounds = np.searchsorted(line, texts.offsets)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = span_hashes(data, starts[first[:-1]], stop) ^ (text.astype(np.uint64) << np.uint64(40))
    _, seen, copies = np.unique(whole, return_index=True, return_inverse=True)
    columns.append((seen[copies] != np.arange(len(whole))).astype(float))
    columns += [length / words / 8, np.log1p(words) / 4, np.isin(data[stop - 1], list(b".!?")), words < 4]
    own = np.minimum(np.stack(columns, 1).astype(float), 3.0)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    filled = np.flatnonzero(np.diff(bounds))
    before[bounds[filled]] = own[bounds[filled]]  # an end has itself for a neighbour
    after[bounds[filled + 1] - 1] = own[bounds[filled + 1] - 1]
    return np.concatenate([own, before, after], 1), length, bounds


@dataclass
class LineModel:
    """Weights of the line measures, with a bias at the end; how much more readily a line is good
    after a good and after a bad one; and the map from a document's mean to its score."""

    weights: np.ndarray
    follow: np.ndarray
    scale: np.ndarray
    empty: float

    def good_lines(self, measures: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of every line to be good, given all lines of its text."""
        push = np.clip(measures @ self.weights[:-1] + self.weights[-1], -30, 30)
        return _marginals(push, self.follow, bounds)[0]

    def scores(self, texts: Texts) -> np.ndarray:
        """The probability of every text to be good."""
        measures, length, bounds = line_measures(texts)
        out = np.full(len(bounds) - 1, self.empty)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            good = self.good_lines(measures, bounds)
            mean = np.add.reduceat(good * length, bounds[filled]) / np.add.reduceat(length, bounds[filled])
            out[filled] = 1 / (1 + np.exp(-(self.scale[0] * mean + self.scale[1])))
        return out


def _marginals(push: np.ndarray, follow: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains side by side, the longest first: per line the probability
    of good, and per line the probabilities of (good, good) and (bad, bad) with the line before.

    States are bad and good.  A line's potential is 1 and exp(push); the potential of two equal
    neighbours is exp(follow[0]) for bad and exp(follow[1]) for good ones, else 1.
    """
    lengths = np.diff(bounds)
    chains = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][chains], lengths[chains]
    bad, good = np.exp(follow)
    here = np.stack([np.ones(len(push)), np.exp(push)], 1)
    forward, backward = np.zeros((len(push), 2)), np.ones((len(push), 2))
    longest = int(lengths[0]) if len(lengths) else 0
    live = [int(np.searchsorted(-lengths, -step, "left")) for step in range(longest + 1)]
    for step in range(longest):
        at = starts[: live[step]]
        if step:
            last = forward[at + step - 1]
            now = np.stack([last[:, 0] * bad + last[:, 1], last[:, 0] + last[:, 1] * good], 1) * here[at + step]
        else:
            at = starts[lengths > 0]
            now = here[at]
        forward[at + step] = now / now.sum(1, keepdims=True)
    for step in range(longest - 1, 0, -1):
        at = starts[: live[step]] + step
        ahead = backward[at] * here[at]
        now = np.stack([ahead[:, 0] * bad + ahead[:, 1], ahead[:, 0] + ahead[:, 1] * good], 1)
        backward[at - 1] = now / now.sum(1, keepdims=True)
    both = forward * backward
    marginal = both[:, 1] / both.sum(1)
    pairs = np.zeros((len(push), 2))
    inner = np.ones(len(push), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    ahead = backward[at] * here[at]
    stay = forward[at - 1] * ahead * np.array([bad, good])
    change = forward[at - 1, 0] * ahead[:, 1] + forward[at - 1, 1] * ahead[:, 0]
    pairs[at] = stay / (stay.sum(1) + change)[:, None]
    return marginal, pairs


def _climb(gradient, start: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Gradient ascent with a step size of its own for each weight."""
    w, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(w)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def trained(texts: list[str | None], labels: list[int], steps: int = 120) -> LineModel:
    """Fit the field by maximum likelihood, then the final map, on labelled texts (1 is good)."""
    parts = [line_measures(part) for part in slices(pa.array(texts, pa.large_string()))]
    measures, length = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    counts = np.concatenate([np.diff(p[2]) for p in parts])
    bounds = np.concatenate([[0], np.cumsum(counts)])
    y = np.array(labels, float)
    share = float(y.mean()) if len(y) else 0.5
    model = LineModel(np.zeros(3 * N_MEASURES + 1), np.zeros(2), np.array([0.0, np.log((share + 1e-3) / (1 - share + 1e-3))]), share)
    if not len(measures) or share in (0.0, 1.0):
        return model
    want = np.repeat(y, counts)
    within = np.arange(len(want)) - np.repeat(bounds[:-1], counts)
    chains = np.append(np.flatnonzero(within % CHAIN == 0), len(want))
    chains = np.unique(np.concatenate([chains, bounds]))
    inner = np.ones(len(want), bool)
    inner[chains[:-1]] = False
    # Each document weighs the same, and so do the good and the bad ones together.
    weight = np.where(want == 1, 0.5 / share, 0.5 / (1 - share)) / np.repeat(np.maximum(counts, 1), counts)
    weight /= weight.sum()

    def gradient(w: np.ndarray) -> np.ndarray:
        push = np.clip(measures @ w[:-3] + w[-3], -30, 30)
        good, pairs = _marginals(push, w[-2:], chains)
        rest = (want - good) * weight
        told = np.stack([1 - want, want], 1)
        follow = ((told - pairs) * (inner * weight)[:, None]).sum(0)
        return np.concatenate([rest @ measures, [rest.sum()], follow]) - 1e-4 * w

    w = _climb(gradient, np.zeros(measures.shape[1] + 3), steps)
    model.weights, model.follow = w[:-2], w[-2:]
    good = model.good_lines(measures, bounds)
    filled = np.flatnonzero(counts)
    mean = np.add.reduceat(good * length, bounds[filled]) / np.add.reduceat(length, bounds[filled])

    def fit(v: np.ndarray) -> np.ndarray:
        rest = y[filled] - 1 / (1 + np.exp(-(v[0] * mean + v[1])))
        return np.array([(rest * mean).mean(), rest.mean()]) - 1e-4 * v

    model.scale = _climb(fit, np.array([4.0, -2.0]), 400)
    return model


def quality_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """A model from the texts of at most ``documents`` labelled rows, chosen by a hash of their id.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, quality``; rows without an id or a
    label are not used, and an id counts once.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "label").collect()
    return trained([r.text for r in rows], [int(r.label == 1) for r in rows])


def with_quality_scores(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row of ``docs``; the higher, the likelier a
    text is good.  Null and empty texts score the share of good texts in training."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                ids = batch["doc_id"].slice(texts.first, texts.last - texts.first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sent.value.scores(texts))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(score, f"doc_id {kind}, score double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every stored document.  A quarter of the labels, chosen by a checksum of
    the document id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = corpus_table(spark, data_dir, "documents")
    model = quality_model(docs, corpus_table(spark, data_dir, "labels").filter(~held_out))
    return with_quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
