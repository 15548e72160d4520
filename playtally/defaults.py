"""Default dates for previews, replays, audits and models.

They describe a single example scenario covering Q1 2024. Jobs that write to user tables never use
these defaults.
"""

from datetime import date, datetime

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 3, 31)

# Extends the backfill past the end of the quarter, to include dates with no log rows.
BACKFILL_END = date(2024, 4, 2)

# The daily run that reports on the leap day, and a later refresh after all late rows have arrived.
RUN_TIME = datetime(2024, 3, 1, 6)
REFRESH_TIME = datetime(2024, 4, 15, 6)

# Run time for log archival and closed-account erasure, on the morning after the quarter ends.
HOUSEKEEPING_TIME = datetime(2024, 4, 1, 6)

LOOKUP_DAYS = (date(2024, 2, 28), date(2024, 2, 29), date(2024, 4, 1))

# Cutoffs that leave a long enough holdout period to evaluate each model's predictions against actuals.
SCORING_DAY = date(2024, 3, 18)
FORECAST_DAY = date(2024, 3, 25)
TRAINING_COHORTS = (date(2024, 1, 1), date(2024, 1, 31))
SCORED_COHORTS = (date(2024, 2, 1), date(2024, 3, 2))
