"""Plan checks: the detectors, screens, features and marts stay in the JVM, never form
all pairs of rows, and read only the transfer columns they use."""

from __future__ import annotations

import re

import pytest

from txnwatch.operators import features, history, rules, screens
from txnwatch.operators.staging import stage_transfers
from txnwatch.sources.transfers import read_transfers


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_screen_reads_only_account_columns(spark, sf0001):
    plan = physical_plan(screens.screen_fan_out(read_transfers(spark, f"{sf0001}/transfers.parquet")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols == {"from_bank", "account_from", "to_bank", "account_to"}


def test_rolling_filters_reach_the_scan(spark, sf0001):
    plan = physical_plan(rules.velocity_spikes(read_transfers(spark, f"{sf0001}/transfers.parquet")))
    assert "PushedFilters: [IsNotNull(timestamp)" in plan
    assert "amount_received" not in plan


def test_features_copy_no_row_for_distinct_counts(spark, sf0001):
    staged = stage_transfers(read_transfers(spark, f"{sf0001}/transfers.parquet"))
    assert "Expand" not in physical_plan(features.sender_features(staged))


def test_screens_of_partners_shuffle_the_pairs_once(spark, sf0001):
    tx = read_transfers(spark, f"{sf0001}/transfers.parquet")
    both = screens.screen_fan_out(tx).select("account_id").union(screens.screen_fan_in(tx).select("account_id"))
    both.collect()
    assert "ReusedExchange" in physical_plan(both)


def test_past_features_read_the_transfers_twice_and_move_each_days_sums_once(spark, sf0001):
    plan = physical_plan(history.features_as_of(stage_transfers(read_transfers(spark, f"{sf0001}/transfers.parquet"))))
    assert plan.count("FileScan parquet") == 2 and plan.count("Exchange hashpartitioning") == 4
