"""Column expressions shared by the jobs."""

from marketlens.functions.calendar import (
    calendar_date, calendar_days, epoch_micros, hour_start, hours_between, month_start,
    seconds_between,
)
from marketlens.functions.geo import haversine_km
from marketlens.functions.text import canonical_city, fold_name, nfc, tidy_state, words

__all__ = [
    "calendar_days", "calendar_date", "epoch_micros", "hour_start", "month_start",
    "hours_between", "seconds_between",
    "haversine_km", "canonical_city", "fold_name", "nfc", "tidy_state", "words",
]
