"""Streaming jobs that update stored tables as raw files land.

None uses a watermark, so late data is never dropped. Each can be stopped and restarted at any
point, and none depends on row order or micro-batch boundaries.
"""

from tierforge.streaming.indicators import LATEST_INDICATORS, keep_newest_indicators
from tierforge.streaming.monitors import (
    CITY_ACTIVITY,
    FAULTS_PER_HOUR,
    count_faults,
    track_city_activity,
)
from tierforge.streaming.runner import Pace
from tierforge.streaming.weather import (
    TRACKED_CITIES,
    update_cities,
    update_daily,
    update_hourly,
)

# Tables written only by streaming jobs.
TABLES = (TRACKED_CITIES, LATEST_INDICATORS, FAULTS_PER_HOUR, CITY_ACTIVITY)

__all__ = [
    "TABLES",
    "Pace",
    "count_faults",
    "keep_newest_indicators",
    "track_city_activity",
    "update_cities",
    "update_daily",
    "update_hourly",
]
