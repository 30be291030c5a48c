"""Default job parameters.

Jobs never read the wall clock, so runs are reproducible; a scheduler passes ``run_date``
or ``now``.
"""

from __future__ import annotations

from datetime import date, datetime, time

from tallywick.periods import Period

# Reports and the nightly load
RUN_DATE = date(2024, 1, 30)
REPORT_DAYS = 14
TOP_POSTS = 20
LOAD_TIME = time(23, 0)

# Alerts
NOW = datetime(2024, 1, 30, 12, 20)
BASELINE_DAYS = 20
MINOR_SIGMAS = 0.2
MAJOR_SIGMAS = 1.0
DASHBOARD_LINK = "https://dashboard.example/alerts"
GRACE_MINUTES = 15

# Experiment and pre-experiment periods and groups
EXPERIMENT_WEEK = Period(date(2024, 1, 15), date(2024, 1, 21))
UNTREATED_WEEK = Period(date(2024, 1, 8), date(2024, 1, 14))
TEST_GROUP = 2
CONTROL_GROUP = 1
TESTED_PAIRS = ((2, 1), (3, 0))
BINS_PER_PAIR = (70, 100)
UNTREATED_GROUPS = (2, 3)

# Metrics and significance tests
SIGNIFICANCE_LEVEL = 0.05
SMOOTHING_STRENGTH = 5.0
BUCKET_SALT = "exp_mess_1"
BUCKETS = 100
COHORT_THRESHOLD = 0.2
FOLDS = 5

# Resampling
SEED = 42
BOOTSTRAP_REPLICATES = 5_000
AA_ITERATIONS = 100_000
AA_SAMPLE_SIZE = 500
RANDOM_PAIRS = 100_000
