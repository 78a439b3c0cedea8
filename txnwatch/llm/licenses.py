"""License statements in documents, by ordered signature rules.

The rules stand in ``license_rules``: a label, a priority, a keyword and a hand-written
pattern each.  A pattern is only tried on texts that hold its keyword.  Where detections overlap,
one that lies within a detection of higher or equal priority is suppressed, so "Apache License
2.0" gives ``apache-2.0`` but not ``apache`` as well.  Patterns run over the text's lower-case
words with single spaces between them, so punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import license_rules
from .arrays import slices
from .tables import corpus_table

#: Phrases that are reported wherever their words stand one after another, with their labels.
PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Rule:
    """A signature; ``priority`` from 1 to 9 also says how sure the rule is."""

    label: str
    priority: int
    keyword: str
    pattern: re.Pattern


def _parsed(lines: str) -> tuple[Rule, ...]:
    found = []
    for line in lines.strip().splitlines():
        label, priority, keyword, pattern = line.split(" | ", 3)
        found.append(Rule(label, int(priority), keyword, re.compile(rf"(?<!\S)(?:{pattern})(?!\S)")))
    return tuple(sorted(found, key=lambda rule: -rule.priority))


#: The signature rules, the highest priority first, and the places of each keyword's rules.
RULES = _parsed(license_rules.RULES)
_BY_KEYWORD = {k: [i for i, rule in enumerate(RULES) if rule.keyword == k] for k in {rule.keyword for rule in RULES}}


def detections(text: str, words: set[str]) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of every detection in ``text`` (words with single spaces) that no other
    one suppresses.  ``words`` are the text's distinct words."""
    places = sorted(place for keyword in _BY_KEYWORD.keys() & words for place in _BY_KEYWORD[keyword])
    spans = [(m.start(), m.end(), RULES[p]) for p in places for m in RULES[p].pattern.finditer(text)]
    spans.sort(key=lambda s: (-s[2].priority, s[0] - s[1], s[0]))
    starts: list[int] = []  # of accepted detections, in order, each ending after the ones before it
    ends: list[int] = []
    kept = []
    for start, end, rule in spans:
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        kept.append((start, end, rule))
        last = at
        while last < len(starts) and ends[last] <= end:
            last += 1
        starts[at:last], ends[at:last] = [start], [end]
    return kept


def _scan_text(text: str) -> tuple:
    words = _WORD.findall(text)
    distinct = set(words)
    places, base = [], set()
    for phrase, label in PHRASES.items():
        if distinct.issuperset(phrase):
            here = [i for i, w in enumerate(words) if w == phrase[0] and tuple(words[i : i + len(phrase)]) == phrase]
            places += here
            base |= {label} if here else set()
    found = detections(" ".join(words), distinct) if distinct & _BY_KEYWORD.keys() else []
    labels = base | {rule.label for _, _, rule in found}
    score = max([rule.priority / 9 for _, _, rule in found] + [5 / 9] * bool(base), default=0.0)
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), score,
    )


_RESULT = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for texts in slices(batch["text"]):
            lowered = texts.lowered().data.tobytes()
            rows += [_scan_text(lowered[a:b].decode("utf-8", "replace"))
                     for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RESULT, strict=True)] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", *_RESULT.names])


def license_scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): the license statements in its text.

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and ``last_word`` are their smallest
    and largest start in words from 0 (null without any), and ``base_labels`` their labels.
    ``labels`` adds those of the signature rules.  ``score`` is how sure the best detection is, 0
    without any.  A null text is empty; repeated rows are scanned alike; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license statements of every stored document."""
    return license_scan(corpus_table(spark, data_dir, "documents"))
