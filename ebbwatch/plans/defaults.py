"""Default date parameters for the built-in queries."""

from datetime import date

from ebbwatch.periods import Period

AS_OF = date(2025, 4, 15)
BACKFILL_START = date(2025, 2, 1)
SUMMARY_SINCE = date(2023, 10, 1)
HISTORY_PERIOD = Period(date(2023, 9, 1), date(2025, 4, 30))
