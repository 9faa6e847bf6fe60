"""Default reporting periods and zones for jobs. The underlying functions accept any values."""

from datetime import date

# Date range covered by the trip tables.
FIRST_DAY = date(2025, 9, 1)
LAST_DAY = date(2025, 12, 31)

# Models are trained on trips before this date and score trips on or after it.
TRAINING_END = date(2025, 12, 1)

# Parameters for the four standard queries.
QUERY_FILE_MONTH = "2025-11"
QUERY_START = date(2025, 11, 1)
QUERY_END = date(2025, 12, 1)
QUERY_DAY = date(2025, 11, 18)
QUERY_ZONE = "Tarrow Quay"
QUERY_ZONE_LABEL = "Orvane | Tarrow Quay"
