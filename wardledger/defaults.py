"""Default dates for queries. Scheduled runs pass their dates explicitly."""

from datetime import date

from wardledger.periods import Period

LAST_CLOSED_DAY = date(2026, 1, 31)
REPORTING_YEAR = Period(date(2025, 1, 1), date(2025, 12, 31))
RECORDED_HISTORY = Period(REPORTING_YEAR.start, LAST_CLOSED_DAY)
LOAD_LOG_PERIOD = Period(REPORTING_YEAR.start, date(2026, 2, 12))

SCHEDULED_RUN_DAY = date(2025, 12, 20)
PREVIEW_RUN_DAY = date(2026, 1, 15)
# One entry per run, so a duplicate date represents a rerun.
DAILY_RUN_DAYS = (
    date(2025, 12, 1),
    date(2025, 12, 2),
    date(2025, 12, 3),
    date(2025, 12, 3),
)
HANDOVER_RUN_DAYS = (date(2025, 11, 30), SCHEDULED_RUN_DAY)
WORKLIST_DAYS = (date(2025, 11, 30), date(2025, 12, 31))

# Models train on data before this date and score the remaining data.
TRAINING_CUTOFF = date(2025, 11, 1)
