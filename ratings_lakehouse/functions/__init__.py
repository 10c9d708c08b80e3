"""Column expressions shared by every job: text typing, time and exact rounding."""

from ratings_lakehouse.functions.numeric import (
    MICRO,
    mean_half_up,
    percent_half_up,
    round_half_up,
    to_micro,
)
from ratings_lakehouse.functions.parsing import (
    integer_from_text,
    integer_text_fails,
    is_blank,
    rating_from_text,
    rating_text_fails,
    trimmed,
)
from ratings_lakehouse.functions.timefns import (
    epoch_to_timestamp,
    hours_between_micros,
    hours_between_seconds,
    iso_weekday_of_epoch,
    month_start,
    period_start,
    utc_date_of_epoch,
    utc_date_of_timestamp,
    utc_hour_of_epoch,
    week_start,
    zoned_date_of_epoch,
)

__all__ = [
    "MICRO",
    "epoch_to_timestamp",
    "hours_between_micros",
    "hours_between_seconds",
    "integer_from_text",
    "integer_text_fails",
    "is_blank",
    "iso_weekday_of_epoch",
    "mean_half_up",
    "month_start",
    "percent_half_up",
    "period_start",
    "rating_from_text",
    "rating_text_fails",
    "round_half_up",
    "to_micro",
    "trimmed",
    "utc_date_of_epoch",
    "utc_date_of_timestamp",
    "utc_hour_of_epoch",
    "week_start",
    "zoned_date_of_epoch",
]
