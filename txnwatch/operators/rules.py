"""Rolling pattern detectors: fan-out, fan-in, two-party round trips and velocity spikes.

Each detector checks its input columns on the driver, drops rows it cannot place in time or
on an account, and returns one alert row per hit.  The trailing windows run as sweeps (see
``txnwatch.functions.sweeps``), so a clearing account with a large share of all transfers is
split across many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (
    MICROS_PER_DAY,
    account_key,
    format_ts,
    from_micros,
    md5_prefix,
    round_half_away,
    round_half_even,
    to_micros,
)
from ..functions.positions import with_position
from ..functions.sweeps import MONEY, days, rolling_partner_window
from ..schema import require_columns

FAN_OUT_COLUMNS = [
    "alert_id", "rule_name", "account_id", "window_start", "window_end",
    "destination_count", "total_amount", "severity",
]
FAN_IN_COLUMNS = [
    "alert_id", "rule_name", "account_id", "window_start", "window_end",
    "source_count", "total_amount", "severity",
]
CYCLE_COLUMNS = [
    "alert_id", "rule_name", "account_id", "cycle_partner", "window_start", "window_end",
    "cycle_amount", "severity",
]
VELOCITY_COLUMNS = [
    "alert_id", "rule_name", "account_id", "spike_date", "daily_count", "baseline_mean",
    "baseline_std", "severity",
]
ALL_RULES_COLUMNS = FAN_OUT_COLUMNS + [
    "source_count", "cycle_partner", "cycle_amount", "spike_date", "daily_count",
    "baseline_mean", "baseline_std",
]
AMOUNT = MONEY
#: Width of the time buckets in which returned money is looked for: thirty days, in microseconds.
RETURN_BUCKET_US = 30 * MICROS_PER_DAY
#: Words of 64 bits in the bitmap of pairs that pay each other.
PAIR_WORDS = 1 << 20


def _located(tx: DataFrame, *, receiver: bool = True) -> DataFrame:
    """Rows placed in time and on a sender (and receiver), with keys and microsecond times."""
    require_columns(tx)
    cond = F.col("timestamp").isNotNull() & F.col("from_bank").isNotNull() & F.col("account_from").isNotNull()
    if receiver:
        cond = cond & F.col("to_bank").isNotNull() & F.col("account_to").isNotNull()
    return tx.filter(cond).select(
        account_key("from_bank", "account_from").alias("src"),
        account_key("to_bank", "account_to").alias("dst"),
        F.col("account_to"),
        to_micros(F.col("timestamp").cast("timestamp_ntz")).alias("t_us"),
        F.col("amount_paid").cast(AMOUNT).alias("amount"),
    )


def _fan_out_windows(tx, window_days, min_destinations, min_total_amount):
    return fan_out_windows(fan_out_rows(tx), window_days, min_destinations, min_total_amount)


def fan_out_rows(tx: DataFrame) -> DataFrame:
    """What the fan-out rule sees of each transfer: ``account_id, partner, t_us, amount``."""
    return _located(tx).select(F.col("src").alias("account_id"), F.col("account_to").alias("partner"), "t_us", "amount")


def fan_out_windows(rows: DataFrame, window_days: float, min_destinations: int, min_total_amount: float) -> DataFrame:
    """The times of ``fan_out_rows`` whose trailing window reaches both thresholds, with its figures."""
    stats = rolling_partner_window(rows, "account_id", "partner", "t_us", "amount", days(window_days))
    return stats.filter(
        (F.col("partners") >= F.lit(min_destinations))
        & (F.col("window_amount") >= F.lit(min_total_amount).cast(AMOUNT))
    )


def fan_out_accounts(
    tx: DataFrame, *, window_days: float = 5, min_destinations: int = 8, min_total_amount: float = 50000
) -> DataFrame:
    """``account_id`` of every sender with a qualifying fan-out window."""
    return _fan_out_windows(tx, window_days, min_destinations, min_total_amount).select("account_id").distinct()


def fan_out_first(
    tx: DataFrame,
    *,
    window_days: float = 5,
    min_destinations: int = 8,
    min_total_amount: float = 50000,
) -> DataFrame:
    """Each sender's earliest trailing window of ``window_days`` holding at least
    ``min_destinations`` distinct receiving account numbers (bank ignored) and at least
    ``min_total_amount`` paid.  Ids are positions from 0 in account order."""
    hits = _fan_out_windows(tx, window_days, min_destinations, min_total_amount)
    first = hits.groupBy("account_id").agg(
        F.min(F.struct("t_us", "partners", "window_amount")).alias("m")
    )
    numbered = with_position(first, [F.col("account_id").asc()], name="pos", start=0)
    alert_id = F.concat(F.lit("fan_out_"), F.format_string("%06d", F.col("pos"))).alias("alert_id")
    return numbered.select(alert_id, *fan_out_alert("m", window_days, min_destinations))


def fan_out_alert(window: str, window_days: float, min_destinations: int) -> list[F.Column]:
    """The columns of a fan-out alert behind its id, from the struct ``window`` of its first window."""
    return [
        F.lit("fan_out").alias("rule_name"),
        F.col("account_id"),
        from_micros(F.col(f"{window}.t_us") - F.lit(days(window_days))).alias("window_start"),
        from_micros(F.col(f"{window}.t_us")).alias("window_end"),
        F.col(f"{window}.partners").cast("long").alias("destination_count"),
        F.col(f"{window}.window_amount").cast("double").alias("total_amount"),
        round_half_even(F.col(f"{window}.partners") / F.lit(float(min_destinations))).alias("severity"),
    ]


def fan_out_peak(
    tx: DataFrame,
    *,
    window_days: float = 5,
    min_destinations: int = 8,
    min_total_amount: float = 50000,
) -> DataFrame:
    """The fan-out test of ``fan_out_first`` summarised over every qualifying window of a
    sender: first and last qualifying times, and the largest count and amount, each on its
    own.  Severity rounds half away from zero; ids are positions from 1 in account order."""
    hits = _fan_out_windows(tx, window_days, min_destinations, min_total_amount)
    peak = hits.groupBy("account_id").agg(
        F.min("t_us").alias("first_us"),
        F.max("t_us").alias("last_us"),
        F.max("partners").alias("partners"),
        F.max("window_amount").alias("window_amount"),
    )
    numbered = with_position(peak, [F.col("account_id").asc()], name="pos", start=1)
    return numbered.select(
        F.concat(F.lit("fan_out_"), F.format_string("%06d", F.col("pos"))).alias("alert_id"),
        F.lit("fan_out").alias("rule_name"),
        F.col("account_id"),
        from_micros("first_us").alias("window_start"),
        from_micros("last_us").alias("window_end"),
        F.col("partners").cast("long").alias("destination_count"),
        F.col("window_amount").cast("double").alias("total_amount"),
        round_half_away(F.col("partners") / F.lit(float(min_destinations))).alias("severity"),
    )


def fan_in_rolling(
    tx: DataFrame,
    *,
    window_days: float = 10,
    min_sources: int = 8,
) -> DataFrame:
    """Every receiver and incoming transfer time whose trailing ``window_days`` window holds at
    least ``min_sources`` distinct sender keys."""
    rows = _located(tx)
    stats = rolling_partner_window(
        rows.select(F.col("dst").alias("account_id"), F.col("src").alias("partner"), "t_us", "amount"),
        "account_id", "partner", "t_us", "amount", days(window_days),
    )
    hits = stats.filter(F.col("partners") >= F.lit(min_sources))
    end = from_micros("t_us")
    wd = int(window_days) if float(window_days).is_integer() else window_days
    return hits.select(
        F.concat(
            F.lit("fan_in_"),
            md5_prefix(F.concat_ws("|", F.col("account_id"), format_ts(end), F.lit(str(wd))), upper=True),
        ).alias("alert_id"),
        F.lit("fan_in").alias("rule_name"),
        F.col("account_id"),
        from_micros(F.col("t_us") - F.lit(days(window_days))).alias("window_start"),
        end.alias("window_end"),
        F.col("partners").cast("long").alias("source_count"),
        F.col("window_amount").cast("double").alias("total_amount"),
        round_half_even(F.col("partners") / F.lit(float(min_sources))).alias("severity"),
    )


def between_mutual_payers(rows: DataFrame) -> DataFrame:
    """The transfers, with ``src`` and ``dst``, whose receiver also paid the sender at some time, and few others.

    Few pairs of accounts pay each other, so what looks for returns has little left to move.  Only a number for
    each pair is shuffled to find them.  Their places in a bitmap of bounded size then pick the transfers
    where they are; a pair that shares its place with one of these isn't told apart.
    """
    pair = F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst")).alias("_pair")
    word, bit = F.pmod(F.shiftrightunsigned("_pair", 6), F.lit(PAIR_WORDS)).cast("int"), F.col("_pair").bitwiseAND(63).cast("int")
    # All pairs of a word lie together, so both groupings share one shuffle.
    ways = rows.filter("src != dst").select(pair, (F.col("src") < F.col("dst")).alias("_up")).withColumn("_word", word).repartition("_word")
    mutual = ways.groupBy("_word", "_pair").agg(F.min("_up").alias("_least"), F.max("_up").alias("_most")).filter("_least != _most")
    places = mutual.groupBy("_word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    held = rows.select("*", pair).withColumn("_word", word).join(F.broadcast(places), "_word", "left")
    return held.filter((F.col("src") == F.col("dst")) | (F.getbit("_bits", bit) == 1)).select(*rows.columns)


def returns_within(legs: DataFrame, returns: DataFrame, window_us: int, bucket_us: int = RETURN_BUCKET_US) -> DataFrame:
    """For legs ``(src, dst, t_us, ...)`` distinct on those three, count and sum the ``returns``
    rows going ``dst`` to ``src`` timed in ``(t, t + window_us]``.

    Legs and returns are shuffled once, by pair and time bucket, with a copy of a return for each bucket
    whose legs it can answer.  There, the running sums of the returns are read at a leg's start and end.
    """
    def bucket(t):
        return F.floor(t / F.lit(bucket_us))

    t, key = F.col("t_us"), ["src", "dst", "_bucket"]
    answers = returns.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.explode(F.sequence(bucket(t - window_us), bucket(t - 1))).alias("_bucket"),
        t.alias("_at"), F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("_amount"),
    )
    both = legs.withColumn("_bucket", bucket(t)).unionByName(answers, allowMissingColumns=True).repartition(*key)
    # A leg subtracts what came back until its start from what came back until its end.
    reads = F.when(F.col("_at").isNotNull(), F.array(F.struct(F.col("_at").alias("_t"), F.lit(0).alias("_sign")))).otherwise(
        F.array(F.struct(t.alias("_t"), F.lit(-1).alias("_sign")), F.struct((t + window_us).alias("_t"), F.lit(1).alias("_sign")))
    )
    so_far = Window.partitionBy(*key).orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    run = both.select("*", F.inline(reads)).select(
        *legs.columns, "_bucket", "_sign", F.count("_at").over(so_far).alias("_n"),
        F.coalesce(F.sum("_amount").over(so_far), F.lit(0)).cast("decimal(37,8)").alias("_sum"),
    )
    others = [c for c in legs.columns if c not in key]
    return run.filter("_sign != 0").groupBy(*key, *others).agg(
        F.sum(F.col("_sign") * F.col("_n")).alias("return_count"),
        F.sum(F.when(F.col("_sign") > 0, F.col("_sum")).otherwise(-F.col("_sum"))).cast("decimal(38,8)").alias("return_amount"),
    ).select(*legs.columns, "return_count", "return_amount")


def cycle_legs(
    tx: DataFrame,
    *,
    window_days: float = 3,
    min_cycle_amount: float = 1000.0,
    bucket_us: int = RETURN_BUCKET_US,
) -> DataFrame:
    """Every transfer of at least ``min_cycle_amount`` answered by its receiver with transfers
    back of at least that amount within ``window_days``.  ``cycle_amount`` is the leg plus all
    its returns; of legs sharing sender, partner and time the largest is kept."""
    large = _located(tx).filter(F.col("amount").isNotNull() & (F.col("amount") >= F.lit(min_cycle_amount)))
    rows = between_mutual_payers(large.drop("account_to"))
    legs = rows.groupBy("src", "dst", "t_us").agg(F.max("amount").alias("leg_amount"))
    w = days(window_days)
    matched = returns_within(legs, rows, w, bucket_us).filter(F.col("return_count") > 0)
    start = from_micros("t_us")
    cycle_amount = (F.col("leg_amount") + F.col("return_amount")).cast("double")
    return matched.select(
        F.concat(
            F.lit("cycle_"),
            md5_prefix(F.concat_ws("|", F.col("src"), F.col("dst"), format_ts(start)), upper=True),
        ).alias("alert_id"),
        F.lit("cycle").alias("rule_name"),
        F.col("src").alias("account_id"),
        F.col("dst").alias("cycle_partner"),
        start.alias("window_start"),
        from_micros(F.col("t_us") + F.lit(w)).alias("window_end"),
        cycle_amount.alias("cycle_amount"),
        round_half_even(cycle_amount / F.lit(1_000_000.0)).alias("severity"),
    )


def daily_baseline(daily: DataFrame, baseline_days: int, *, zero_filled: bool) -> DataFrame:
    """Add the baseline of each account-day: ``n`` days, sum ``s`` and sum of squares ``q`` of
    the counts ``c`` on the ``baseline_days`` days before it.

    ``daily`` has one row per account and active day (``account_id``, ``day``, ``c``).  With
    ``zero_filled`` idle days since the account's first day count as zeros; otherwise only
    active days count.  The frame spans at most ``baseline_days`` rows of one account, so the
    window never grows with the account's volume.
    """
    frame = Window.partitionBy("account_id").orderBy("day").rangeBetween(-baseline_days, -1)
    out = daily.withColumn("s", F.coalesce(F.sum("c").over(frame), F.lit(0)).cast("long")).withColumn(
        "q", F.coalesce(F.sum(F.col("c") * F.col("c")).over(frame), F.lit(0)).cast("long")
    )
    if zero_filled:
        first = F.min("day").over(Window.partitionBy("account_id"))
        n = F.least(F.lit(baseline_days), F.col("day") - first)
    else:
        n = F.count("c").over(frame)
    return out.withColumn("n", n.cast("long"))


def _exceeds(z: float, strict: bool) -> F.Column:
    """Exact test of ``c`` against ``mean + z * sd`` of the baseline, on integers.

    With ``d = n*c - s`` and ``v = n*q - s*s`` (so sd > 0 iff v > 0), the test is
    ``d > 0`` and ``d^2 (n - 1) > z^2 n v`` (or ``>=``).  Decimals keep large counts exact.
    """
    dec = "decimal(38,0)"
    n, c, s, q = (F.col(x).cast(dec) for x in ("n", "c", "s", "q"))
    d = n * c - s
    v = n * q - s * s
    lhs = d * d * (n - F.lit(1).cast(dec))
    z2 = z * z
    if float(z2).is_integer():
        rhs = F.lit(int(z2)).cast(dec) * n * v
        cmp = lhs > rhs if strict else lhs >= rhs
    else:
        rhs = F.lit(z2) * n.cast("double") * v.cast("double")
        cmp = lhs.cast("double") > rhs if strict else lhs.cast("double") >= rhs
    positive = d > F.lit(0) if strict else d >= F.lit(0)
    return (v > F.lit(0)) & positive & cmp


def _baseline_stats():
    n = F.col("n").cast("double")
    s = F.col("s").cast("double")
    var = (F.col("n") * F.col("q") - F.col("s") * F.col("s")).cast("double") / (n * (n - F.lit(1.0)))
    return s / n, F.sqrt(var)


def velocity_spikes(
    tx: DataFrame,
    *,
    baseline_days: int = 30,
    z_threshold: float = 3.0,
    min_baseline_days: int = 3,
) -> DataFrame:
    """Days on which a sender's count of transfers (with an amount) exceeds the mean of its
    zero-filled trailing ``baseline_days`` baseline by more than ``z_threshold`` sample
    deviations.  The baseline needs ``min_baseline_days`` days since the first active day."""
    rows = _located(tx, receiver=False)
    daily = rows.groupBy(F.col("src").alias("account_id"), F.unix_date(F.to_date(from_micros("t_us"))).alias("day")).agg(
        F.count("amount").alias("c")
    )
    based = daily_baseline(daily, baseline_days, zero_filled=True)
    spikes = based.filter((F.col("n") >= F.lit(min_baseline_days)) & _exceeds(z_threshold, strict=True))
    mean, sd = _baseline_stats()
    spike_date = F.date_from_unix_date("day").cast("timestamp_ntz")
    return spikes.select(
        F.concat(
            F.lit("vel_"),
            md5_prefix(
                F.concat(F.col("account_id"), F.lit("|"), F.date_format(spike_date, "yyyy-MM-dd"), F.lit(" 00:00:00")),
                upper=True,
            ),
        ).alias("alert_id"),
        F.lit("velocity").alias("rule_name"),
        F.col("account_id"),
        spike_date.alias("spike_date"),
        F.col("c").cast("long").alias("daily_count"),
        round_half_even(mean).alias("baseline_mean"),
        round_half_even(sd).alias("baseline_std"),
        round_half_even((F.col("c") - mean) / sd).alias("severity"),
    )


def all_rules(
    tx: DataFrame,
    *,
    fan_out_kwargs: dict | None = None,
    fan_in_kwargs: dict | None = None,
    cycle_kwargs: dict | None = None,
    velocity_kwargs: dict | None = None,
) -> DataFrame:
    """The four rolling detectors stacked into one table, null-padded, ranked by severity
    (ties by rule, account and alert id)."""
    require_columns(tx)
    parts = [
        fan_out_first(tx, **(fan_out_kwargs or {})),
        fan_in_rolling(tx, **(fan_in_kwargs or {})),
        cycle_legs(tx, **(cycle_kwargs or {})),
        velocity_spikes(tx, **(velocity_kwargs or {})),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.select(*ALL_RULES_COLUMNS).orderBy(
        F.col("severity").desc_nulls_last(), "rule_name", "account_id", "alert_id"
    )
