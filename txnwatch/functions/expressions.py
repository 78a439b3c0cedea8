"""Column expressions: account keys, hashed ids, time conversions and the two roundings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
#: Decimal type holding amounts exactly while they are added and subtracted in a sweep.
AMOUNT_DECIMAL = "decimal(38,10)"


def account_key(bank: str | Column, account: str | Column) -> Column:
    """``<bank as decimal>:<account>``; null when either part is null."""
    bank = F.col(bank) if isinstance(bank, str) else bank
    account = F.col(account) if isinstance(account, str) else account
    return F.concat(bank.cast("string"), F.lit(":"), account)


def to_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a zoneless timestamp (the session runs in UTC)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts.cast("timestamp"))


def from_micros(us: str | Column) -> Column:
    """Zoneless timestamp from microseconds since the epoch."""
    us = F.col(us) if isinstance(us, str) else us
    return F.timestamp_micros(us).cast("timestamp_ntz")


def day_start(ts: str | Column) -> Column:
    """The zoneless timestamp truncated to midnight."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts).cast("timestamp_ntz")


def day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a zoneless timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(ts))


def format_ts(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with six fraction digits only when they are not all zero."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    frac = F.pmod(to_micros(ts), F.lit(1_000_000))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )


def md5_prefix(text: Column, upper: bool = False, digits: int = 6) -> Column:
    """First ``digits`` hex digits of the MD5 of ``text``."""
    h = F.substring(F.md5(text), 1, digits)
    return F.upper(h) if upper else h


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even on the scaled double, as NumPy does (9/8 gives 1.12)."""
    scale = 10.0**places
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round half away from zero on the scaled double, as SQL engines do (9/8 gives 1.13)."""
    scale = 10.0**places
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null unless the denominator is positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))
