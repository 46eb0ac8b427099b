"""Default job parameters.

Jobs take the reference time as a parameter instead of reading the system clock, so reruns and
runs that cross midnight produce the same result. The dates below correspond to the January 2026
month-end close; scheduled runs pass their own.
"""

from datetime import date, datetime

NOW = datetime(2026, 2, 1, 6, 0, 0)
TODAY = date(2026, 2, 1)
REPORT_DAY = date(2026, 1, 31)

ROLLING_DAYS = 90
SEED = 42
