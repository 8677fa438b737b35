"""Default business settings shared across jobs. Jobs accept them as arguments."""

from datetime import date

# Snapshot date of the source tables, and the date of the preceding monthly fetch.
AS_OF_DATE = date(2026, 7, 4)
MONTHLY_RUN_DATE = date(2026, 7, 1)

# Minimum popularity for a film to be fetched.
POPULARITY_THRESHOLD = 10.0

# Last page to read from each hot list.
LAST_PAGE = 50

# Minimum vote count for a rating to be considered reliable.
MIN_VOTES = 100

# Minimum rating for a film to count as highly rated.
HIGH_RATING = 7.5
