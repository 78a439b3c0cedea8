"""The skew-proof window helpers against brute-force Python over small random tables.

Tiny bucket widths split one key's timeline across many buckets, so the bucket offsets and
bucket edges are exercised; the data has tied times, repeated rows and null amounts.
"""

from __future__ import annotations

import random
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnwatch.functions.positions import with_position, with_running_totals
from txnwatch.functions.sweeps import rolling_partner_window, running_sums
from txnwatch.operators import rules
from txnwatch.operators.rules import cycle_legs, returns_within

WINDOW = 50


def random_rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rnd.choice(["hub", "hub", "hub", "a", "b"])
        partner = rnd.choice(["p1", "p2", "p3", "p4", "p5", "p6", key])
        t = rnd.randrange(0, 400)
        amount = None if rnd.random() < 0.1 else Decimal(rnd.randrange(1, 10_000)) / Decimal(100)
        rows.append((key, partner, t, amount))
    rows += rows[:20]  # repeated rows
    return rows


def brute_window(rows):
    out = {}
    for key, t in {(r[0], r[2]) for r in rows}:
        inside = [r for r in rows if r[0] == key and t - WINDOW <= r[2] <= t]
        amounts = [r[3] for r in inside if r[3] is not None]
        out[(key, t)] = (len({r[1] for r in inside}), sum(amounts) if amounts else None, len(amounts))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rolling_partner_window(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "k string, p string, t long, a decimal(12,2)")
    got = rolling_partner_window(df, "k", "p", "t", "a", WINDOW).collect()
    expected = brute_window(rows)
    assert len(got) == len(expected)
    for r in got:
        count, total, n = expected[(r.k, r.t)]
        assert r.partners == count
        assert (r.window_amount is None and total is None) or r.window_amount == total
        assert r.amount_rows == n


def test_busy_keys_give_the_same_windows(spark):
    rows = random_rows(4)
    df = spark.createDataFrame(rows, "k string, p string, t long, a decimal(12,2)")
    got = rolling_partner_window(df, "k", "p", "t", "a", WINDOW, busy_rows=100).collect()  # only the hub has more
    assert {(r.k, r.t): (r.partners, r.window_amount, r.amount_rows) for r in got} == brute_window(rows)
    assert len(got) == len(brute_window(rows))


def test_rows_of_quiet_keys_are_shuffled_once(spark):
    df = spark.createDataFrame(random_rows(5), "k string, p string, t long, a decimal(12,2)")
    plan = rolling_partner_window(df, "k", "p", "t", "a", WINDOW)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("LeftAnti")[0].count("Exchange hashpartitioning") == 1


def test_transfers_are_shuffled_few_times_to_find_their_returns(spark, sf0001):
    legs = cycle_legs(spark.read.parquet(f"{sf0001}/transfers.parquet"))
    assert legs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 5


@pytest.mark.parametrize("bucket", [3, 1000])
def test_running_sums(spark, bucket):
    rnd = random.Random(5)
    rows = [(rnd.choice("xyz"), rnd.randrange(0, 60), rnd.randrange(-5, 20)) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = running_sums(df, ["k"], "t", ["v"], bucket).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.v_run == sum(v for k, t, v in rows if k == r.k and t <= r.t)


def test_returns_within(spark):
    rnd = random.Random(9)
    names = ["A", "B", "C"]
    rows = [
        (rnd.choice(names), rnd.choice(names), rnd.randrange(0, 100), Decimal(rnd.randrange(1, 500)))
        for _ in range(150)
    ]
    tx = spark.createDataFrame(rows, "src string, dst string, t_us long, amount decimal(28,8)")
    legs = tx.select("src", "dst", "t_us").distinct()
    got = returns_within(legs, tx, 10, bucket_us=4).collect()
    expected = {}
    for s, d, t in {(r[0], r[1], r[2]) for r in rows}:
        back = [r for r in rows if r[0] == d and r[1] == s and t < r[2] <= t + 10]
        expected[(s, d, t)] = (len(back), sum((r[3] for r in back), Decimal(0)))
    assert len(got) == len(expected)
    for r in got:
        assert (r.return_count, r.return_amount) == expected[(r.src, r.dst, r.t_us)]


def test_positions_and_running_totals(spark):
    rnd = random.Random(3)
    rows = [(f"id{i:04d}", rnd.choice("gh"), rnd.randrange(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, g string, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.pos for r in with_position(df, order, name="pos", groups=["g"], ranges=7).collect()}
    for g in "gh":
        ranked = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        assert [got[r[0]] for r in ranked] == list(range(1, len(ranked) + 1))
    cum = {r.id: r.v_cum for r in with_running_totals(df, order, ["v"], ranges=7).collect()}
    running = 0
    for r in sorted(rows, key=lambda r: (-r[2], r[0])):
        running += r[2]
        assert cum[r[0]] == running


@pytest.mark.parametrize("ranges", [4, 200])
def test_each_position_of_a_million_rows_is_given_once(spark, ranges, scratch_dir):
    rows = spark.range(1_000_000).select("id", F.xxhash64("id").alias("score"), F.lit("x").alias("extra"))
    placed = with_position(rows, [F.col("score").asc(), F.col("id").asc()], name="pos", ranges=ranges)
    placed.write.parquet(f"{scratch_dir}/placed")
    stored = spark.read.parquet(f"{scratch_dir}/placed")
    assert stored.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first() == (1, 1_000_000, 1_000_000)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_one_way_transfers_are_not_shuffled_to_find_returns(spark, monkeypatch, words):
    monkeypatch.setattr(rules, "PAIR_WORDS", words)
    two_way = [("a", "b", 1, 5), ("b", "a", 2, 6), ("b", "a", 2, 6), ("c", "c", 3, 7), ("d", "b", 4, None), ("b", "d", 5, 8)]
    one_way = [(f"x{i}", f"y{i}", i, i) for i in range(200)]
    rows = spark.createDataFrame(two_way + one_way, "src string, dst string, t_us long, amount long")
    found = rules.between_mutual_payers(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"_word"}
    kept = [tuple(r) for r in found.collect()]
    assert sorted(map(repr, two_way)) == sorted(repr(r) for r in kept if r[0][0] != "x")
    assert len(kept) < len(two_way) + (20 if words > 1 else 100)
