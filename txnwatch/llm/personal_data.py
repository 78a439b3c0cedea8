"""Personal data and credentials by bootstrapped contextual extraction.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  They and
credentials of a well-known form are the seeds.  A seed behind a label, such as ``token = "`` or
``phone: ``, induces that label as a pattern.  Spark then scores the graph of patterns and the identifiers seen
behind them: a pattern is as good as its identifiers, and an identifier as its best pattern.
Identifiers of high score that no form covers are found wherever they stand.  Values that could
be plain words are found only behind the labels of credentials and of trusted identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import slices
from .tables import corpus_table, kept_in_shared_folder

#: Kinds of spans; the first four are found by form alone, the last by its context.
KINDS = ("email", "ip", "card", "phone", "identifier")
#: Rounds over which values that are not trusted yet support each other.
ROUNDS = 3
#: Score from which a pattern's identifiers count as found.
CONFIDENCE = 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z_/+-]{0,40}[0-9])[A-Za-z0-9](?:[A-Za-z0-9_/+-]*[A-Za-z0-9])?")
_LABEL = re.compile(r"([^\W\d]+) ?([=:]) ?[\"']?$")
#: Credentials that are known by their form: access key ids and long hexadecimal digests.
_KNOWN = re.compile(r"AKIA[0-9A-Z]{16}|[0-9a-f]{32,64}")
#: Labels whose values are credentials by definition.
_SEED_LABELS = frozenset({"password", "passwd", "secret", "api_key"})
_SEED_LABEL = rf"(?:{'|'.join(sorted(_SEED_LABELS))}) ?[=:]"
#: What follows a label: a quoted string, a number in groups, or all up to a space, the next
#: parameter, a closing tag or the label of a credential.
_VALUE = re.compile(
    r"(?:(?<=[^\W\d])|(?<=[^\W\d] ))[=:] ?(?:"
    rf"\"((?:(?!{_SEED_LABEL})(?:\\.|[^\"\\\n]))+)\"|'((?:(?!{_SEED_LABEL})(?:\\.|[^'\\\n]))+)'|[\"'<]?("
    r"[+(]?[0-9][0-9() .-]*[0-9](?=[.,;:!?)]*(?:\s|$))"
    rf"|(?:(?!{_SEED_LABEL}|[&,;?][^\W\d]{{1,40}}=|</)\S)+))",
    re.IGNORECASE,
)
#: Values of 8 characters or more with a digit; with spaces only if they are numbers.
_TELLING = re.compile(r"(?=.{8})(?:(?=\D*[0-9])\S+|[0-9() +.-]+)")
_MARKS = np.isin(np.arange(256), list(b"0123456789@=:"))

_SPAN = "struct<start:int,kind:int,end:int>"
_SEEN = "struct<start:int,end:int,value:string,pattern:string,seed:boolean,covered:boolean,word:boolean>"


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def spans_by_form(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every e-mail address, IP address, card and phone number, in order."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, done))
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _pattern(text: str, start: int) -> str | None:
    label = _LABEL.search(text[max(0, start - 40) : start])
    return f"{label[1].lower()} {label[2]}" if label else None


def identifiers(text: str) -> Iterator[tuple[int, int, str, str | None, bool]]:
    """Start, end and value of every token of 8 characters or more with a digit, the label before
    it, if any, and whether it is a seed."""
    for m in _IDENTIFIER.finditer(text):
        if m.end() - m.start() >= 8:
            pattern = _pattern(text, m.start())
            seed = bool(_KNOWN.fullmatch(m[0])) or bool(pattern and pattern[:-2] in _SEED_LABELS)
            yield m.start(), m.end(), m[0], pattern, seed


def labelled_values(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and label of the whole value behind every label, whatever it consists of."""
    for m in _VALUE.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(".,;:)]}>\"'`"))
        label = _LABEL.search(text[max(0, m.start() - 40) : m.start() + 1])
        if label and start < end:
            yield start, end, f"{label[1].lower()} {label[2]}"


def _candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Identifiers and labelled values outside ``spans``, and the labelled ones of ``spans`` as seeds.

    Two fields follow those of ``identifiers``: whether the place is covered by another span, so
    that it only teaches, and whether the value could be a plain word.  Such a value is named
    together with its label, as it says nothing about other places.
    """
    out = [(s, e, text[s:e], pattern, True, True, False) for s, _, e in spans if (pattern := _pattern(text, s))]
    tokens = {t[:2]: t for t in identifiers(text)}
    places = iter(sorted(tokens))
    place = next(places, None)
    for start, end, pattern in labelled_values(text):
        if (start, end) in tokens:
            continue
        seed, value = pattern[:-2] in _SEED_LABELS, text[start:end]
        word = not _TELLING.fullmatch(value)
        out.append((start, end, f"{pattern} {value}" if word else value, pattern, seed, False, word))
        while place and place[0] < start:
            place = next(places, None)
        while seed and place and place[1] <= end:  # parts of a credential are known elsewhere, too
            if place[0] == start or not re.search(r"\s", value):
                out.append((*tokens.pop(place)[:3], None, True, True, False))
            place = next(places, None)
    out += [(*t, False, False) for t in tokens.values()]
    return [t for t in out if t[5] or not any(s <= t[0] and t[1] <= e for s, _, e in spans)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    seen = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()),
                               ("pattern", pa.string()), ("seed", pa.bool_()), ("covered", pa.bool_()), ("word", pa.bool_())]))
    for batch in batches:
        spans: list[list] = [[] for _ in range(batch.num_rows)]
        tokens: list[list] = [[] for _ in range(batch.num_rows)]
        for texts in slices(batch["text"]):
            marks = np.flatnonzero(_MARKS[texts.data])
            counts = np.diff(np.searchsorted(marks, texts.offsets))
            for row in np.flatnonzero(counts) + texts.first:  # the others hold no digit, @ or label
                text = batch["text"][row].as_py()
                spans[row] = spans_by_form(text)
                tokens[row] = _candidates(text, spans[row])
        to_dicts = lambda rows, kind: [[dict(zip(kind.value_type.names, x, strict=True)) for x in r] for r in rows]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(to_dicts(spans, span), span), pa.array(to_dicts(tokens, seen), seen)],
            names=["doc_id", "text_key", "spans", "seen"],
        )


def _trusted_values(seen: DataFrame, rounds: int, confidence: float) -> DataFrame:
    """``value`` of the identifiers that a pattern or their form vouches for.

    Patterns and values form a graph.  Two unknown values are counted for every pattern besides
    its own, so one lucky seed does not make a pattern.  Possible words are no part of the graph;
    they are trusted behind patterns most of whose values are.

    After ``rounds`` rounds the trusted values are the seeds of the next pass, until a pass adds none.
    Doubtful values start each pass at 0, or their mutual support would in the end trust them all.
    """
    labelled = seen.filter("pattern is not null").select("pattern", "value", "word", "seed").distinct()
    seen = seen.filter("not word")
    values = seen.groupBy("value").agg(F.max("seed").alias("seed"))
    edges = kept_in_shared_folder(seen.filter("pattern is not null").select("pattern", "value").distinct())
    trusted = -1
    while True:
        scores = values.select("value", F.col("seed").cast("double").alias("score"))
        for _ in range(rounds):
            patterns = edges.join(scores, "value").groupBy("pattern").agg(
                (F.sum("score") / (F.count(F.lit(1)) + 2)).alias("score")
            )
            best = edges.join(patterns, "pattern").groupBy("value").agg(F.max("score").alias("best"))
            scores = kept_in_shared_folder(
                values.join(best, "value", "left").select(
                    "value",
                    F.when(F.col("seed") | (F.col("best") >= confidence), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
                )
            )
        values = scores.select("value", (F.col("score") >= confidence).alias("seed"))
        before, trusted = trusted, values.filter("seed").count()
        if trusted == before:
            break
    known = values.filter("seed").select("value")
    sure = F.col("known").isNotNull() | (F.col("word") & F.col("seed"))
    patterns = (
        labelled.join(known.withColumn("known", F.lit(True)), "value", "left")
        .groupBy("pattern")
        .agg((F.count_if(sure) / (F.count(F.lit(1)) + 2)).alias("share"))
    )
    words = labelled.filter("word").join(patterns, "pattern").filter(F.col("seed") | (F.col("share") >= confidence))
    return known.unionAll(words.select("value").distinct())


def _text_key(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256))


def personal_data_spans(docs: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``text_key``, the spans found by form (``spans``) and
    all spans (``all_spans``), each with its start, kind (a position in ``KINDS``) and end in
    characters, the end exclusive.

    Spans depend on the text alone, so equal texts have equal spans.  A null text is empty and has
    none.  Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", _text_key("text"))
    scanned = kept_in_shared_folder(keyed.mapInArrow(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key binary, spans array<{_SPAN}>, seen array<{_SEEN}>"
    ))
    seen = scanned.select("text_key", F.inline("seen"))
    kind = F.lit(KINDS.index("identifier")).alias("kind")
    found = (
        seen.filter("not covered").join(_trusted_values(seen, rounds, confidence), "value")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", kind, "end")).alias("more"))
    )
    every = F.sort_array(F.concat("spans", F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))))
    return scanned.join(found, "text_key", "left").select("doc_id", "text_key", "spans", every.alias("all_spans"))


def _written(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["row"]
        names = [field.name for field in rows.type]
        columns = dict(zip(names, rows.flatten(), strict=True))
        texts = columns["text"].to_pylist()
        spans = batch["found_spans"].to_pylist()
        for row, marks in enumerate(spans):
            if marks:
                parts, done = [], 0
                for span in marks:
                    if span["start"] >= done:
                        parts += [texts[row][done : span["start"]], f"[{KINDS[span['kind']].upper()}]"]
                    done = max(done, span["end"])
                texts[row] = "".join([*parts, texts[row][done:]])
        columns["text"] = pa.array(texts, columns["text"].type)
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)


def with_redacted_text(docs: DataFrame) -> DataFrame:
    """``docs`` with each found span of ``text`` replaced by its kind in brackets, such as
    ``[EMAIL]``; overlapping spans are replaced once.  All rows and columns stay."""
    spans = personal_data_spans(docs).filter(F.size("all_spans") > 0)
    spans = spans.groupBy("text_key").agg(F.first("all_spans").alias("found_spans"))
    rows = docs.select(F.struct("*").alias("row"), _text_key("text").alias("text_key"))
    return rows.join(spans, "text_key", "left").select("row", "found_spans").mapInArrow(_redact, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every stored document."""
    spans = personal_data_spans(corpus_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return spans.select(
        "doc_id", *counts, F.sha2(_written("spans"), 256).alias("base_sha256"), _written("all_spans").alias("spans")
    )
