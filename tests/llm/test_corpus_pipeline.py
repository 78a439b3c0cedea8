"""Stages of the corpus pipeline on built documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    near = [*words[:94], *(f"x{i}" for i in range(10))]  # 90 of them in common: 90 / 110 = 0.82
    far = [*words[:90], *(f"y{i}" for i in range(14))]  # 86 in common: 86 / 114 = 0.75
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, near, far])], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [0, 2]


def test_copies_are_dropped_by_row_and_not_by_id(spark):
    rows = [(5, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (5, "g h i j k l"), (None, "g h i j k l"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept) == [(1, "a b c d e f"), (5, "g h i j k l"), (7, None)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_all_stages_over_stored_tables(spark, scratch_dir):
    rng = random.Random(6)
    clean, item = [prose(rng, 120) for _ in range(6)], prose(rng, 12)
    texts = {
        1: clean[0], 2: clean[1], 3: clean[0], 4: f"{clean[2]} {item} {clean[3]}", 5: "too short", 6: None, 7: "",
        8: f"{clean[4]} jo@mail.example.org", 9: " ".join(["a b c"] * 60),  # the address is made up
    }
    columns = "doc_id long, text string, lang string, source string, n_chars long, row int, text_key string, words string"
    rows = [(i, t, "en", "web", len(t or ""), i, "key", None) for i, t in texts.items()]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(kept) == [1, 2, 8]
    assert kept[8].text == f"{clean[4]} [EMAIL]" and kept[8].n_chars == len(kept[8].text)
    for i, row in kept.items():
        assert (row.row, row.text_key, row.words, row.lang) == (i, "key", None, "en") and row.token_ids


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_every_stage_takes_an_empty_table(spark, scratch_dir, stage):
    spark.createDataFrame([(1, "a b c d e")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, n_chars long")
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, scratch_dir).count() == 0
