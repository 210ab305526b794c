"""Column-level helpers: UTC calendar, tariffs, code cleanup."""

from wattleaf.functions.calendar import (day_first_date, day_start_utc, days_in_month,
                                         month_int, parse_request_date, strict_iso_date,
                                         utc_day, utc_hour, utc_text, year_int)
from wattleaf.functions.codes import board, norm_lower, norm_upper
from wattleaf.functions.tariff import (DEFAULT_TARIFF, OFF_PEAK_RATE, ON_PEAK_RATE,
                                       TIERS_AS_WRITTEN, TIERS_CHAINED, Tariff,
                                       percent_error, split_offpeak,
                                       split_onpeak, tier_price)

__all__ = [
    "DEFAULT_TARIFF", "OFF_PEAK_RATE", "ON_PEAK_RATE", "TIERS_AS_WRITTEN", "TIERS_CHAINED",
    "Tariff", "board", "day_first_date", "day_start_utc", "days_in_month",
    "month_int", "norm_lower", "norm_upper", "parse_request_date", "percent_error",
    "split_offpeak", "split_onpeak", "strict_iso_date", "tier_price", "utc_day", "utc_hour",
    "utc_text", "year_int",
]
