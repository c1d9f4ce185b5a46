"""Default query arguments. Dates are fixed rather than read from the system clock to keep runs reproducible."""

from datetime import date

RUN_DAY = date(2024, 4, 29)
LAST_RUN_DAY = date(2024, 5, 1)
# Train/test split: models are trained on rows collected before this day and evaluated on later rows.
SPLIT_DAY = date(2024, 3, 30)

TARGET_PLAYER = 3_000_000_001
REPORT_DAYS = 30
REPORT_TIERS = (7, 8, 9, 10)
MIN_TIER = 7
TIME_ZONE = "Europe/Berlin"
