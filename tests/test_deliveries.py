"""A new delivery joins the history once and changes the alerts it should."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from txnwatch.operators.third_party_cycles import _triangles, cycle_via_third_account
from txnwatch.plans import jobs

from .rows import T0, transfer, transfers


def _line(src, dst):
    """One delivered line, made up for the test."""
    return f"2022/09/03 08:00,70,{src},70,{dst},10.00,US Dollar,10.00,US Dollar,ACH,0"


def _folder(spark, folder, lines):
    both_ways = [p for a, b in ("AB", "AC", "KL", "KM") for p in ((a, b), (b, a))]
    transfers(spark, [transfer(a, b, 10) for a, b in both_ways]).write.parquet(f"{folder}/transfers.parquet")
    spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").write.parquet(f"{folder}/transfer_lines.parquet")
    return folder


def test_new_and_changed_alerts(spark, scratch_dir):
    pairs = ("AD", "DA", "DE", "ED")
    folder = _folder(spark, scratch_dir, [_line(*p) for p in pairs] + ["broken,line"])
    for _ in range(2):  # a rerun adds nothing twice
        got = {r.alert_key: (r.old_metric, r.new_metric, r.status) for r in jobs.refresh_alerts_after_delivery(spark, folder).collect()}
        assert got == {
            "cycle_70:A": (2.0, 3.0, "changed"), "cycle_70:K": (2.0, 2.0, "unchanged"), "cycle_70:D": (None, 2.0, "new"),
        }
        assert jobs.transfer_history(spark, folder).count() == 8 + len(pairs)
    quarantine = spark.read.parquet(jobs.store(spark, folder, "delivery_quarantine"))
    assert [r.line for r in quarantine.collect()] == ["broken,line"]


def test_an_empty_delivery_changes_nothing(spark, scratch_dir):
    got = jobs.refresh_alerts_after_delivery(spark, _folder(spark, scratch_dir, []))
    assert {(r.alert_key, r.status) for r in got.collect()} == {("cycle_70:A", "unchanged"), ("cycle_70:K", "unchanged")}


def test_money_comes_back_through_two_accounts(spark):
    def at(hours):
        return T0 + dt.timedelta(hours=hours)

    rows = [
        transfer("A", "B", 2000, at(0)), transfer("A", "B", 2000, at(5)), transfer("B", "C", 2000, at(6)),
        transfer("C", "A", 1500, at(7)), transfer("C", "A", 1800, at(72)), transfer("C", "A", 9000, at(79)),
        # Times must rise, and small amounts do not count.
        transfer("P", "Q", 2000, at(1)), transfer("Q", "R", 2000, at(1)), transfer("R", "P", 2000, at(2)),
        transfer("S", "T", 2000, at(1)), transfer("T", "U", 999, at(2)), transfer("U", "S", 2000, at(3)),
    ]
    # The return after 79 hours is more than three days after the last payment to B.
    expected = {("70:A", "70:B", "70:C", at(0), at(7), 1800.0)}
    got = {tuple(r) for r in cycle_via_third_account(transfers(spark, rows + rows)).collect()}
    assert got == expected
    assert cycle_via_third_account(transfers(spark, rows).filter(F.lit(False))).count() == 0


def test_one_ring_of_payers_gives_cycles_from_each_of_them(spark):
    legs = spark.createDataFrame([tuple(pair) for pair in ("AB", "BC", "CA", "AD")], "src string, dst string")
    assert _triangles(legs).count() == 1
    times = [T0 + dt.timedelta(hours=h) for h in range(5)]
    rows = [transfer(*pair, 1000 + i, times[i]) for i, pair in enumerate(("AB", "BC", "CA", "AB", "BC"))]
    got = {(r.account_id, r.window_start, r.window_end, r.returned_amount) for r in cycle_via_third_account(transfers(spark, rows)).collect()}
    assert got == {(f"70:{a}", times[i], times[i + 2], 1002.0 + i) for i, a in enumerate("ABC")}
