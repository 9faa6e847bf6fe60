"""Thresholds that distinguish plausible trips from meter errors."""

SHORT_TRIP_MILES = 1
IMPLAUSIBLE_MILES = 100
MAX_PLAUSIBLE_FARE = 500

# Valid trip duration range for travel-time analysis: one minute to three hours.
RIDE_SECONDS = (60, 10_800)
