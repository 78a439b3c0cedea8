"""Near-duplicate groups against an all-pairs comparison in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from txnwatch.llm import near_duplicates as nd


def _plain_groups(rows: list[tuple[int, str | None]], percent: int = 85) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(sets)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a < b and sets[a] and sets[b] and group[a] != group[b]:
                    if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
                        changed = True
    return {i: (len(sets[i]), group[i]) for i in ids}


def _edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


def _rows() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \t\n", "one two", "ONE two", "one two three", "É É É É É É", "é é é é é é"]
    common = [f"shared{j}" for j in range(60)]
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(20, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base = _edited(base, rng.randrange(6), rng)  # each copy is edited on, so groups are chains
            texts.append("\n".join(base))
        texts.append(" ".join(common + base[:30]))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [512, 3])
def test_groups_equal_an_all_pairs_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(docs).collect()}
    assert got == _plain_groups(rows)


def test_empty_table_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "A b c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in nd.near_duplicate_groups(docs).collect())
    assert got == [(0, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]


def test_match_threshold_bounds_the_chance_of_a_miss():
    assert nd.match_threshold(1.0) == nd.COORDINATES
    assert 10 < nd.match_threshold(0.85) < 0.85 * nd.COORDINATES
