"""Counts and verdicts of the quality rules against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from txnwatch.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            inside |= {i, i + 1, i + 2}
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    prose = " ".join(rng.choice(["river", "été", "walks", "slow", "under", "trees"]) + str(i % 7) for i in range(90))
    texts = [None, "", "a\x00b c", "a a a a a", "x y z x y z", "one\ntwo\none\n\n\none ", prose, prose.upper() + "!! " * 60]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randrange(300))) for _ in range(20)]
    texts += ["\n".join(rng.choice(["the same line", "## another | line", " \t"]) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        want = plain_counts(text or "")
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
        assert not (r.base_failed and r.kept)
    assert not got[7].kept


def test_order_of_rules_never_changes_a_verdict(spark):
    rng = random.Random(8)
    clean = [" ".join(f"word{rng.randrange(10**6)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(80)) for _ in range(5)]
    junk = [" ".join(f"{w}###" for w in clean[0].split()), clean[1].upper()]
    docs = spark.createDataFrame(list(enumerate([*clean, *junk])), "doc_id long, text string")
    rules = quality_rules.RULES
    for order in (rules, rules[::-1]):
        assert sorted(r.doc_id for r in quality_rules.passing_documents(docs, order).collect()) == [0, 1, 2, 3, 4]
    assert quality_rules.quality_verdicts(docs.limit(0)).count() == 0
