"""Tariffs: time-of-use electricity rates, the block water tariff, and the
daily target split, as Spark Column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-use electricity rates per kWh: on-peak and off-peak.
ON_PEAK_RATE = 4.1839
OFF_PEAK_RATE = 2.6037

# On-peak (electric) and day-time (water) hours: 08:00 up to the end of hour 18,
# UTC, eleven hours; the other thirteen hours are off-peak.
ONPEAK_FIRST_HOUR = 8
ONPEAK_LAST_HOUR = 18

# A daily target figure is split 11/24 on-peak and 13/24 off-peak.
ONPEAK_SHARE_HOURS = 11
OFFPEAK_SHARE_HOURS = 13


@dataclass(frozen=True)
class Tariff:
    on_peak: float = ON_PEAK_RATE
    off_peak: float = OFF_PEAK_RATE


DEFAULT_TARIFF = Tariff()

# Block water tariff as the dashboard prices it. Each line is
# (upper bound exclusive, offset subtracted from t, rate, base added);
# the last line has no bound. Quantities below 11 pay t * 18.25.
TIERS_AS_WRITTEN = (
    (11, 0, 18.25, 0.0),
    (21, 10, 21.5, 182.25),
    (31, 20, 25.5, 397.5),
    (51, 30, 28.5, 652.5),
    (81, 50, 31.0, 1222.5),
    (101, 80, 31.25, 2152.5),
    (301, 100, 31.5, 2777.5),
    (1001, 300, 31.75, 9077.5),
    (2001, 1000, 32.0, 31302.5),
    (3001, 2000, 32.25, 63302.5),
    (None, 0, 32.5, 95552.5),
)

# Corrected block tariff: every base chains from the block below
# (10 * 18.25 = 182.5) and the top block subtracts 3000.
TIERS_CHAINED = (
    (11, 0, 18.25, 0.0),
    (21, 10, 21.5, 182.5),
    (31, 20, 25.5, 397.5),
    (51, 30, 28.5, 652.5),
    (81, 50, 31.0, 1222.5),
    (101, 80, 31.25, 2152.5),
    (301, 100, 31.5, 2777.5),
    (1001, 300, 31.75, 9077.5),
    (2001, 1000, 32.0, 31302.5),
    (3001, 2000, 32.25, 63302.5),
    (None, 3000, 32.5, 95552.5),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier_price(quantity: Column | str, tiers=TIERS_AS_WRITTEN) -> Column:
    """Price of a quantity by a block table; the first matching line wins.

    A null quantity prices 0; a negative one falls in the first line.
    """
    t = _col(quantity).cast("double")
    expr = None
    for bound, offset, rate, base in tiers:
        price = (t - F.lit(float(offset))) * F.lit(rate) + F.lit(base) if offset else t * F.lit(rate) + F.lit(base)
        if bound is None:
            expr = expr.when(t.isNotNull(), price) if expr is not None else F.when(t.isNotNull(), price)
        else:
            cond = t < F.lit(float(bound))
            expr = expr.when(cond, price) if expr is not None else F.when(cond, price)
    return expr.otherwise(F.lit(0.0))


def percent_error(actual: Column | str, target: Column | str) -> Column:
    """|(actual - target) / target * 100|; null for a null side or a zero target."""
    a, t = _col(actual).cast("double"), _col(target).cast("double")
    return F.when(a.isNotNull() & t.isNotNull() & (t != 0), F.abs((a - t) / t * F.lit(100.0)))


def split_onpeak(units: Column | str) -> Column:
    return _col(units) / F.lit(24.0) * F.lit(float(ONPEAK_SHARE_HOURS))


def split_offpeak(units: Column | str) -> Column:
    return _col(units) / F.lit(24.0) * F.lit(float(OFFPEAK_SHARE_HOURS))
