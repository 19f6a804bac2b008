"""Code lists and label vocabularies of the accident export.

These values are fixed by the police export format; they are stated here once,
in their natural order, and every operator reads them from this module.
"""

from __future__ import annotations

# Time-of-day periods, six hours each; anything that is not 0-17 is night.
EARLY_MORNING = "early morning (00:00-05:59)"
MORNING = "morning (06:00-11:59)"
AFTERNOON = "afternoon (12:00-17:59)"
NIGHT = "night (18:00-23:59)"
TIME_PERIODS = (EARLY_MORNING, MORNING, AFTERNOON, NIGHT)

# Weekday names, Monday = 0 ... Sunday = 6.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Gender codes of a party.
GENDER_LABELS = {1: "male", 2: "female", 3: "non-person", 4: "untraced", 5: "other"}

# Severity classes: code 1 is A1 (death within 24 hours), code 2 is A2 (injury).
SEVERITY_CLASSES = {1: "A1", 2: "A2"}

# Weather code meaning rain.
RAIN_WEATHER_CODE = 6

# Vehicle category by the first two characters of the vehicle code.
VEHICLE_CATEGORY_BY_PREFIX = {
    "A0": "bus",
    "A1": "heavy truck",
    "A2": "trailer",
    "A3": "trailer",
    "A4": "tractor",
    "B0": "car",
    "B1": "light truck",
    "C0": "motorcycle",
    "D0": "military",
    "E0": "special",
    "F0": "slow vehicle",
    "H0": "person",
}
OTHER_VEHICLE = "other vehicle"

# Model vehicle groups: categories folded into six groups so that rare classes
# do not separate the outcome in the logistic regression.
VEHICLE_GROUP_BY_CATEGORY = {
    "motorcycle": "motorcycle",
    "car": "car",
    "light truck": "light truck",
    "bus": "heavy",
    "heavy truck": "heavy",
    "trailer": "heavy",
    "tractor": "heavy",
    "slow vehicle": "slow vehicle",
    "person": "other",
    "special": "other",
    "military": "other",
    "other vehicle": "other",
}

# Age bands of the demographic report, in band order (age 60 is in 46-60).
AGE_BANDS = ("under 18", "18-30", "31-45", "46-60", "over 60")

# Values above this speed limit (km/h) are recording errors.
MAX_SPEED_LIMIT = 110

# Offset from the Minguo (ROC) calendar year to the Gregorian year.
ROC_YEAR_OFFSET = 1911

# The nine code and measure columns that arrive as spreadsheet doubles.
INTEGER_CODE_COLUMNS = (
    "gender_code",
    "injury_code",
    "cause_code_individual",
    "cause_code_main",
    "drinking_code",
    "license_code",
    "hit_and_run_code",
    "speed_limit",
    "age",
)
