"""Thresholds of the cleaning and monitoring rules.

Every comparison against these values is strict. The defaults are the production values;
callers loosen or tighten a rule by passing a modified copy.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class GateConfig:
    """Quality tests a report must pass before any flag is computed."""

    max_accuracy_m: float = 2000.0  # horizontal_accuracy must be below this
    min_decimals_exclusive: int = 2  # both coordinates need more decimals than this
    zero_device_id: str = "00000000-0000-0000-0000-000000000000"


@dataclass(frozen=True)
class FlagConfig:
    """Parameters of the seven report flags."""

    stacked_cell_chars: int = 8  # cell length matched against the cluster-cell list
    infection_region_chars: int = 2  # geohash prefix that scopes a replay's infection
    conflict_km: float = 5.0  # device-minute bounding-box diagonal above this conflicts
    replay_minute_modulus: int = 15  # recurrence key: minute of the hour modulo this
    replay_decimals: int = 4  # recurrence key: canonical position truncated to this
    replay_week_days: int = 7  # rule 1 and 2: whole weeks apart
    replay_shift_minutes: int = 45  # rule 1: time-of-day shift in multiples of this
    replay_next_day_minutes: int = 61  # rule 3: next day with a multiple of this shift
    segment_jump_km: float = 50.0  # a hop above this opens a new travel segment
    plausible_speed_km_per_min: float = 25.0  # segment top speed below this is plausible
    plausible_span_min: int = 120  # or a segment spanning more minutes than this
    plausible_min_reports: int = 10  # and the segment needs more reports than this
    earth_radius_km: float = 6371.0


@dataclass(frozen=True)
class InflowConfig:
    """Parameters of the daily inflow check."""

    as_of: _dt.date = _dt.date(2024, 4, 1)  # the run date; it is excluded from the window
    lookback_days: int = 30  # calendar: as_of - lookback_days .. as_of - 1
    sigma: float = 3.0  # alert when the latest day is below mean - sigma * std

    @property
    def first_day(self) -> _dt.date:
        return self.as_of - _dt.timedelta(days=self.lookback_days)

    @property
    def last_day(self) -> _dt.date:
        return self.as_of - _dt.timedelta(days=1)


@dataclass(frozen=True)
class ScaleConfig:
    """Limits that decide between broadcast and shuffle plans, and split hot groups."""

    broadcast_max_rows: int = 1_000_000  # a side is broadcast only when counted below this
    device_buckets: int = 256  # stored tables that are refreshed by device are cut into this many parts
    device_tasks: int = 4  # tasks per shuffle partition where whole device histories are sorted
    copies_chunk: int = 10_000  # a group of identical reports is re-expanded in chunks of this


GATE = GateConfig()
FLAGS = FlagConfig()
INFLOW = InflowConfig()
SCALE = ScaleConfig()
