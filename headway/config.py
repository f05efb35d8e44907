"""Default parameters of the high-frequency and priority-area rules.

Every job takes these as keyword arguments; the values below are the
planning rules the jobs implement by default.
"""

from __future__ import annotations

# Weekday peak windows in service seconds, both ends excluded:
# 06:00:00 < t < 09:59:00 and 15:00:00 < t < 18:59:00.
AM_PEAK = ("AM Peak", 21600, 35940)
PM_PEAK = ("PM Peak", 54000, 68340)
PEAKS = (AM_PEAK, PM_PEAK)
AM, PM = AM_PEAK[0], PM_PEAK[0]

# Headway is this many minutes divided by the number of distinct visits.
HEADWAY_MINUTES = 240

# A stop row is high frequency when its rounded headway is below this.
HF_HEADWAY_BELOW = 16

# GTFS route_type of buses.
BUS_ROUTE_TYPE = 3

# Distances in metres: a fifth of a mile for transfer neighbours, quarter
# and half mile for buffers, and the thin buffer used for stop-to-route
# distance.
TRANSFER_METRES = 321.869
QUARTER_MILE = 402.336
HALF_MILE = 804.672
ROUTE_LINE_BUFFER = 0.10

# Criteria labels.
MEETS = "Meets TPA Criteria"
DOES_NOT_MEET = "Does Not Meet TPA Criteria"

# Systems and statuses of non-bus stations that count toward priority areas.
STATION_SYSTEMS = ("Rail", "Light Rail", "Ferry", "Bus Rapid Transit", "Cable Car")
STATION_STATUSES = ("Existing", "Planned", "Under Construction")

# Text values read as missing in registries and catalogs (compared lower-case).
NULL_WORDS = ("", "null", "na", "none", "nodata")

# Rows of the scan-line raster used to measure unions of buffers, in metres.
SPAN_STEP = 10.0

# Sides of the polygon drawn for a circular buffer ring.
RING_SIDES = 120
