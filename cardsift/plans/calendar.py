"""Default dates for the jobs that replay or split history. Each can be overridden by a job argument."""

from datetime import datetime

# Start dates of Q2 to Q4, and the end of the reporting year.
QUARTER_STARTS = (datetime(2025, 4, 1), datetime(2025, 7, 1), datetime(2025, 10, 1))
LAST_QUARTER = QUARTER_STARTS[-1]
YEAR_CLOSE = datetime(2026, 1, 1)

# Batch cutoffs for replays whose result does not depend on the batch boundaries.
HALF_YEAR_CUTOFFS = (datetime(2025, 4, 1), datetime(2025, 10, 1))

# The time at which the upload replay stops and restarts.
INGEST_STOP = datetime(2026, 2, 1, 1, 30)

# Models are trained on data before these cutoffs and score the remaining data.
CASE_TRAINING_END = datetime(2025, 7, 1)
REVIEW_TRAINING_END = datetime(2025, 9, 1)
