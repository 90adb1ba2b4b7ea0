"""Constants of the case-list preset.

Operators take column names and values as parameters; these are the defaults
for the case line-list.  Spelling lookups for outcomes and ages are not here:
they live in the ``term_map`` table, which the jobs read.
"""

from __future__ import annotations

# Outcome text the source writes instead of a real outcome (a portal link).
JUNK_OUTCOMES = ("https://case-portal.example/daily-cases.php",)

# Columns that must be present for a case to be modelled.
REQUIRED_COLUMNS = ("outcome", "sex", "age", "date_confirmation")

# Identifier, free-text and place columns left out of the model table.
IDENTIFIER_COLUMNS = (
    "source",
    "data_moderator_initials",
    "additional_information",
    "city",
    "province",
    "country",
    "geo_resolution",
    "country_new",
    "admin_id",
)

# Short names of the five day-first date columns, used in gap names.
DATE_COLUMNS = {
    "onset": "date_onset_symptoms",
    "admission": "date_admission_hospital",
    "confirmation": "date_confirmation",
    "travel": "travel_history_dates",
    "deathordischarge": "date_death_or_discharge",
}

# Day gaps difference_<a>_<b> = a minus b, in this order.
GAP_PAIRS = (
    ("admission", "onset"),
    ("confirmation", "onset"),
    ("onset", "travel"),
    ("deathordischarge", "onset"),
    ("admission", "confirmation"),
    ("admission", "travel"),
    ("deathordischarge", "admission"),
    ("deathordischarge", "confirmation"),
    ("confirmation", "travel"),
)

# Outcome that makes the fatality label 1.
POSITIVE_OUTCOME = "Deceased"

# Five canonical outcomes of the outcome lookup.
CANONICAL_OUTCOMES = ("Deceased", "Recovered", "Discharged", "Receiving Treatment", "Stable")

LABEL = "deceased_binary"
KEY = "case_id"

# Categorical features of the cleaned table.
CATEGORICAL_FEATURES = ("age_band", "sex", "symptoms", "chronic_disease", "travel_history_location")

# Categorical features always kept by selection, and one-hot encoded for the models.
FORCED_CATEGORICALS = ("age_band", "sex")

# Numeric features of the model vector, after the one-hot slots.
MODEL_NUMERIC_FEATURES = (
    "chronic_disease_binary",
    "symptoms_binary",
    "travel_history_binary",
    "latitude",
    "longitude",
)

COORDINATES = ("latitude", "longitude")

# Search spaces of the tuned models.
LOGISTIC_C_GRID = (2.0, 3.0, 4.0, 5.0, 6.0, 7.0)
LOGISTIC_FOLDS = 7
KNN_K_GRID = (4, 5, 6)
KNN_FOLDS = 5
FOREST_FOLDS = 3
FOREST_GRID = {"num_trees": (90, 100, 110), "max_depth": (40, 50, 60)}
FOREST_RANDOM_SPACE = {
    "num_trees": tuple(range(200, 2000, 10)),
    "bootstrap": (True, False),
    "min_split": (2, 4, 6),
    "max_depth": (5, 10, 20, 30, 40),
}

# Fast settings that skip the searches.
LOGISTIC_C = 4.0
KNN_K = 5
FOREST_TREES = 100
FOREST_DEPTH = 50
FOREST_BOOTSTRAP = False
