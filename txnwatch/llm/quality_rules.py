"""Rule-based text quality as a short-circuit cascade of Spark expressions.

Each rule looks at one fraction of a text and rejects it beyond a limit.  A sample is run through
every rule alone to measure what the rule costs, its counts included, and how many texts it
rejects; the cascade then tries the rules in order of rejections per second.  A text leaves at the
first rule it fails, before repeated windows are counted unless a rule for them comes first.  The
order changes the run time only: a text is kept exactly if it passes every rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table

#: Rows of the sample that only serves to order the rules, and the length their texts stay below.
SAMPLE_ROWS = 500
SAMPLE_CHARS = 50_000
#: How often each rule sees the sample, so that its own work outweighs the start of a job.
SAMPLE_REPEATS = 4

_SPACES = "[\\x20\\x09-\\x0D]+"
#: Bits that hold a word's place in its text.
_PLACE_BITS = 25


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``test`` is true of its counts and its text."""

    name: str
    test: Callable[[], Column]
    needs_windows: bool = False  #: whether ``test`` reads ``n_repeat_words``, the costliest count


def _count(characters: str) -> Column:
    """Characters of the text that match the class ``characters``."""
    return F.length("text") - F.length(F.regexp_replace("text", characters, ""))


#: Limits are far from what prose reaches, so that unusual but clean texts stay.
RULES = (
    Rule("symbols", lambda: F.col("n_symbols") > 0.2 * F.col("n_words")),
    Rule("repeated lines", lambda: (F.col("n_dup_lines") > 3) & (F.col("n_dup_lines") > 0.3 * F.size("lines"))),
    Rule("word length", lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))),
    Rule("repeated words", lambda: F.col("n_repeat_words") > 0.3 * F.col("n_words"), True),
    Rule("capitals", lambda: _count("\\p{Lu}++") > 0.4 * F.col("word_chars")),
    Rule("exclamations", lambda: _count("[!?]++") > 0.4 * F.col("n_words")),
    Rule("letters", lambda: _count("\\p{L}++") < 0.5 * F.col("word_chars")),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside a 3-word window that the text holds twice or more.

    Windows are sorted by hash, then place, so that equal ones stand together.  As long as the
    places fit, both share one number, and the few windows whose shortened hashes agree are
    compared word by word.  Texts of more words sort pairs of a whole hash and a place.
    """
    place = (1 << _PLACE_BITS) - 1

    def windows(key: Callable[[Column, Column], Column]) -> Column:
        def at(i: Column) -> Column:
            return key(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), i)

        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), at))

    def alike(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b).between(0, place)

    def equal(a: Column, b: Column) -> Column:
        i, j = a.bitwiseAND(place).cast("int"), b.bitwiseAND(place).cast("int")
        same = [F.get(words, i + k) == F.get(words, j + k) for k in range(3)]
        return alike(a, b) & same[0] & same[1] & same[2]

    def beside(found: Column, test: Callable[[Column, Column], Column]) -> Column:
        return F.filter(found, lambda x, at: test(x, F.get(found, at - 1)) | test(x, F.get(found, at + 1)))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda i, at: F.coalesce(F.least(F.get(places, at + 1) - i, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)

    packed = windows(lambda h, i: h.bitwiseAND(~place).bitwiseOR(i))
    packed = _let(packed, lambda every: _let(beside(every, alike), lambda some: beside(some, equal)))
    paired = windows(lambda h, i: F.struct(h.alias("hash"), i.cast("bigint").alias("place")))
    paired = _let(paired, lambda every: beside(every, lambda a, b: a["hash"] == b["hash"]))
    places = F.when(F.size(words) <= place, F.transform(packed, lambda x: x.bitwiseAND(place)))
    places = F.sort_array(places.otherwise(F.transform(paired, lambda x: x["place"])))
    return F.when(F.size(words) < 3, F.lit(0).cast("bigint")).otherwise(_let(places, covered))


def _computed_once(df: DataFrame) -> DataFrame:
    """``df`` behind a step across which Spark moves no filter or expression.  Without it, a filter on
    a count is pushed below the words, and the text is split anew for every word."""
    return df.select(F.inline(F.array(F.struct("*"))))


def _with_words(docs: DataFrame) -> DataFrame:
    """``row``, which holds all columns of ``docs``, ``doc_id, text``, the words, the lines that hold a
    word, and the counts that cost little; a null text is empty.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``# * $ % & | < >``, and ``n_dup_lines`` the lines holding a word
    that equal an earlier line.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.struct("*").alias("row"), "doc_id", text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = F.array_remove(F.split("text", _SPACES), "")
    return _computed_once(docs.select("*", lines.alias("lines"), words.alias("words"))).select(
        "*", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.translate("text", " \t\n\u000b\f\r", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )


def _with_windows(words: DataFrame) -> DataFrame:
    """``words`` with ``n_repeat_words``, the words of repeated 3-word windows."""
    return _computed_once(words.withColumn("n_repeat_words", _repeat_words(F.col("words"))))


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on the first ``rows`` texts of usual length, the best first."""
    first = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter(F.length("text") < SAMPLE_CHARS)
    sample = docs.sparkSession.createDataFrame(first.limit(rows).collect(), first.schema)
    repeats = F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS)))
    words = _with_words(sample.select("*", repeats.alias("repeat"))).persist()
    total = max(words.count(), 1)

    def measured(test: Column, over: DataFrame) -> tuple[int, float]:
        began = time.perf_counter()
        return over.filter(test).count(), time.perf_counter() - began

    idle = min(measured(F.length("text") < 0, words)[1] for _ in range(2))
    gains = {}
    for rule in rules:
        rejected, seconds = measured(rule.test(), _with_windows(words) if rule.needs_windows else words)
        gains[rule.name] = (rejected / total) / max(seconds - idle, 1e-3)
    words.unpersist()
    return sorted(rules, key=lambda rule: -gains[rule.name])


def _passes(rules: list[Rule]) -> Column:
    """True where no rule rejects; a rule is tried only if all before it have passed."""
    passed = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        passed = passed.when(rule.test(), F.lit(False))
    return passed.otherwise(F.lit(True))


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half of their words in
    repeated 3-word windows; these are never kept, nor are texts that fail one of ``rules``.  Null
    and empty texts fail.  Every row has its own verdict, repeated ids included; other columns
    are ignored.
    """
    return _with_windows(_with_words(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _base_failed().alias("base_failed"), (~_base_failed() & _passes(ordered_rules(docs, rules))).alias("kept"),
    )


def passing_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, all columns, that ``quality_verdicts`` keeps."""
    order = ordered_rules(docs, rules)
    first = next((at for at, rule in enumerate(order) if rule.needs_windows), len(order))
    left = _with_words(docs).filter((F.col("n_words") >= 50) & _passes(order[:first]))
    return _with_windows(left).filter(~_base_failed() & _passes(order[first:])).select("row.*")


def document_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every stored document."""
    return quality_verdicts(corpus_table(spark, data_dir, "documents"))
