"""Hand-made cases for the rolling detectors, the whole-period screens and the marts, with
results worked out by hand from the rules' definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from txnwatch.operators import features, profiling, rules, screens
from txnwatch.operators.staging import stage_transfers

from .rows import T0, daily, transfer, transfers

DAY = dt.timedelta(days=1)


def fan_out(spark, rows):
    return rules.fan_out_first(transfers(spark, rows)).collect()


# --- first fan-out window ------------------------------------------------------------------


def spread(src, receivers, each, when=T0):
    """``src`` pays ``each`` to every one of ``receivers`` numbered accounts."""
    return [transfer(src, f"{src}-{when:%d%H}-{i:02d}", each, when) for i in range(receivers)]


@pytest.mark.parametrize(
    "receivers, each, severity",
    [(8, 6250, 1.0), (12, 5000, 1.5), (20, 2500, 2.5), (7, 90_000, None), (8, 6249.99, None), (40, 3.5, None)],
)
def test_both_thresholds_are_inclusive(spark, receivers, each, severity):
    got = [(r.rule_name, r.destination_count, r.severity) for r in fan_out(spark, spread("payer", receivers, each))]
    assert got == ([("fan_out", receivers, severity)] if severity else [])


def test_window_gathers_bursts_and_reports_the_moment_it_fills(spark):
    bursts = [spread("slow", 3, 9_000, T0 + d * DAY) for d in (0, 2, 4, 8, 9)]
    (alert,) = fan_out(spark, sum(bursts, []))
    assert (alert.window_start, alert.window_end) == (T0 - DAY, T0 + 4 * DAY)
    assert (alert.destination_count, alert.total_amount) == (9, 81_000.0)
    assert fan_out(spark, bursts[0] + bursts[3]) == []


def test_alerts_are_numbered_by_account(spark):
    rows = spread("zeta", 9, 7_000) + spread("beta", 30, 7_000, T0 + DAY) + spread("kilo", 2, 7_000)
    assert {r.account_id: r.alert_id for r in fan_out(spark, rows)} == {
        "70:beta": "fan_out_000000", "70:zeta": "fan_out_000001",
    }


def test_columns_are_checked_and_kept_without_transfers(spark):
    assert rules.fan_out_first(transfers(spark, [])).toPandas().columns.tolist() == rules.FAN_OUT_COLUMNS
    with pytest.raises(ValueError, match="missing required columns"):
        rules.fan_out_first(transfers(spark, []).drop("to_bank"))


@pytest.mark.parametrize("late, hits", [(dt.timedelta(0), 1), (dt.timedelta(minutes=1), 0)])
def test_window_closed_at_both_ends(spark, late, hits):
    rows = [transfer("A", f"D{i}", 6250) for i in range(7)]
    rows.append(transfer("A", "D7", 6250, T0 + 5 * DAY + late))
    assert len(fan_out(spark, rows)) == hits


def test_peak_summarises_every_qualifying_window(spark):
    rows = [transfer("A", f"D{i}", 7000) for i in range(8)]
    rows += [transfer("A", f"E{i}", 7000, T0 + DAY) for i in range(4)]
    r = rules.fan_out_peak(transfers(spark, rows)).collect()[0]
    assert (r.alert_id, r.window_start, r.window_end) == ("fan_out_000001", T0, T0 + DAY)
    assert (r.destination_count, r.total_amount) == (12, 84000.0)


# --- fan-in --------------------------------------------------------------------------------


def test_fan_in_reports_every_qualifying_time(spark):
    rows = [transfer(f"S{i}", "R", 10) for i in range(8)]
    rows.append(transfer("S8", "R", 10, T0 + DAY))
    out = sorted(rules.fan_in_rolling(transfers(spark, rows)).collect(), key=lambda r: r.window_end)
    assert [(r.account_id, r.source_count) for r in out] == [("70:R", 8), ("70:R", 9)]
    assert out[0].window_start == T0 - 10 * DAY
    assert out[0].alert_id.startswith("fan_in_") and out[0].alert_id[7:].isupper()


# --- round trips ---------------------------------------------------------------------------


def test_cycle_sums_the_leg_and_all_returns(spark):
    rows = [transfer("A", "B", 2000), transfer("B", "A", 3000, T0 + DAY), transfer("B", "A", 5000, T0 + DAY)]
    out = rules.cycle_legs(transfers(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.account_id, r.cycle_partner, r.cycle_amount, r.severity) == ("70:A", "70:B", 10000.0, 0.01)
    assert (r.window_start, r.window_end) == (T0, T0 + 3 * DAY)


@pytest.mark.parametrize("delay, hits", [(dt.timedelta(0), 0), (3 * DAY, 1), (3 * DAY + dt.timedelta(minutes=1), 0)])
def test_cycle_return_window(spark, delay, hits):
    rows = [transfer("A", "B", 2000), transfer("B", "A", 2000, T0 + delay)]
    legs = rules.cycle_legs(transfers(spark, rows)).filter("account_id = '70:A'")
    assert legs.count() == hits


def test_small_return_counts_for_the_screen_only(spark):
    tx = transfers(spark, [transfer("A", "B", 2000), transfer("B", "A", 500, T0 + DAY)])
    assert rules.cycle_legs(tx).count() == 0
    r = screens.screen_cycles(tx).collect()
    assert [(x.account_id, x.cycle_count) for x in r] == [("70:A", 1)]
    assert r[0].severity == 0.0


def test_self_transfer_answers_later_self_transfers(spark):
    tx = transfers(spark, [transfer("A", "A", 2000), transfer("A", "A", 2000, T0 + DAY)])
    out = rules.cycle_legs(tx).collect()
    assert [(r.account_id, r.cycle_partner, r.window_start) for r in out] == [("70:A", "70:A", T0)]


# --- velocity ------------------------------------------------------------------------------


def test_z_of_exactly_three(spark):
    tx = transfers(spark, daily("A", [1, 2, 3, 5]))
    assert rules.velocity_spikes(tx).count() == 0
    out = screens.screen_velocity(tx).collect()
    assert [(r.account_id, r.peak_count, r.severity) for r in out] == [("70:A", 5, 3.0)]


def test_flat_baseline_never_spikes(spark):
    assert rules.velocity_spikes(transfers(spark, daily("A", [2, 2, 2, 50]))).count() == 0


def test_idle_days_count_as_zero_in_the_rolling_baseline(spark):
    tx = transfers(spark, daily("A", [1, 0, 0, 10]))
    out = rules.velocity_spikes(tx).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.daily_count, r.baseline_mean, r.baseline_std, r.severity) == (10, 0.33, 0.58, 16.74)
    assert r.spike_date == dt.datetime(2022, 9, 4)
    assert screens.screen_velocity(tx).count() == 0


# --- features and profiles -----------------------------------------------------------------


def test_receive_only_account(spark):
    tx = transfers(spark, [transfer("A", "B", 100), transfer("C", "B", 300)])
    feat = {r.account_id: r for r in features.account_features(stage_transfers(tx)).collect()}
    b = feat["70:B"]
    assert (b.total_txn_sent, b.total_amount_sent, b.unique_destinations_sent) == (0, 0.0, 0)
    assert b.first_txn_sent_at is None and b.avg_daily_txn_sent is None
    assert b.destination_diversity_ratio_sent is None
    assert b.send_receive_ratio == 0.0
    assert (b.total_txn_received, b.total_amount_received, b.unique_sources_received) == (2, 400.0, 2)
    assert feat["70:A"].send_receive_ratio is None
    assert len(features.account_features(stage_transfers(tx)).columns) == 35


def test_amount_between_the_bands(spark):
    tx = transfers(spark, [transfer("A", "B", 9999.5), transfer("A", "B", 9999), transfer("A", "B", 10000)])
    bands = {r.amount_band: r["count"] for r in profiling.threshold_bands(tx).collect()}
    assert bands == {"$9000-$9999": 1, "$10000-$10500": 1, "other": 1}
