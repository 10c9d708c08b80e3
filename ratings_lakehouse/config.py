"""Fixed values of the ratings product: bounds, thresholds and run parameters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Inclusive bounds of a valid star rating.
MIN_VALID_RATING = 0.5
MAX_VALID_RATING = 5.0

# Quality thresholds of the refresh gate (inclusive, applied to rounded values).
COMPLETENESS_MIN_PCT = 99.0
UNIQUENESS_MIN_PCT = 100.0
VALIDITY_MIN_PCT = 99.0
FRESHNESS_MAX_HOURS = 24.0

UTC = dt.timezone.utc

# Default run parameters for scheduled jobs: one load time per run and the
# time the checks are made, both fixed so that reruns give identical tables.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC)
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 1, 0, 0, tzinfo=UTC)


@dataclass(frozen=True)
class RunParameters:
    """The two clocks of a refresh: load time stamped on rows, and check time."""

    run_ts: dt.datetime = field(default=DEFAULT_RUN_TS)
    as_of: dt.datetime = field(default=DEFAULT_AS_OF)

    def __post_init__(self) -> None:
        for name in ("run_ts", "as_of"):
            value = getattr(self, name)
            if value.tzinfo is None:
                object.__setattr__(self, name, value.replace(tzinfo=UTC))
