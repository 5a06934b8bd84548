"""Default dates for jobs that run on a data directory.

These match the sample event log, which covers 2024-01-15 to 2024-03-10. Scheduled jobs never use
them; they get their dates from arguments or saved state.
"""

from datetime import date

from clickledger.functions.clock import utc
from clickledger.operators.events import MAX_TIMESTAMP

CURSOR = utc("2024-02-12 09:30:00")

# Upper bounds for successive incremental refresh runs.
REFRESH_CUTOFFS = (CURSOR, utc("2024-03-01 14:35:00"), MAX_TIMESTAMP, MAX_TIMESTAMP)

# A fixed write timestamp keeps job output deterministic.
WRITE_TIME = utc("2024-03-11 00:00:00")

CYCLE_TIMES = tuple(utc(f"2024-03-12 {time}") for time in ("00:50", "00:55", "01:00"))

ARCHIVE_CUTOFFS = (date(2024, 2, 1), date(2024, 3, 1), date(2024, 3, 1))

BACKFILL_START_DATE = date(2024, 1, 17)
BACKFILL_END_DATE = date(2024, 1, 23)

# Models are trained on data before these cutoffs and evaluated on the rest.
HOLDOUT_START = utc("2024-02-26 00:00:00")
FORECAST_START = date(2024, 3, 4)
