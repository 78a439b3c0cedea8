"""Test items planted in long documents, against a plain containment count."""

from __future__ import annotations

import random

import pytest

from txnwatch.llm.decontamination import contained_items, without_contained_items


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_chars", [1 << 20, 300])
def test_every_contained_item_is_found(spark, block_chars):
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(prose(rng.randrange(5, 70)))) for i in range(25)] + [(90, None), (91, ""), (92, "two words")]
    docs = [(1000, None), (1001, ""), (1002, "Two WORDS"), (1003, items[0][1]), (1003, items[0][1])]
    for i in range(60):
        words = prose(rng.randrange(10, 3000))
        planted = items[i % 25][1].upper().split()
        for _ in range(i % 4):
            planted[rng.randrange(len(planted))] = "changed"
        at = rng.randrange(len(words))
        docs.append((i, " \n".join(words[:at] + planted + words[at:])))
    want = sorted((d, i) for d, t in docs for i, q in items
                  if shingles(q) and 10 * len(shingles(t) & shingles(q)) >= 8 * len(shingles(q)))
    table = spark.createDataFrame([(*d, "?") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contained_items(table, benchmark, block_chars=block_chars).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == want and len(want) > 30
    left = without_contained_items(table, benchmark, block_chars=block_chars)
    assert sorted(r.doc_id for r in left.collect()) == sorted(d for d, _ in docs if d not in {w[0] for w in want})
    assert contained_items(table, benchmark.limit(0)).count() == contained_items(table.limit(0), benchmark).count() == 0
