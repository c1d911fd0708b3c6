"""Business constants: export date range, sentinel values and analysis thresholds."""

from datetime import date

# Export date range. The latest month supplies the default member file and cannot be labelled yet.
FIRST_MONTH = date(2020, 1, 1)
LATEST_MONTH = date(2021, 3, 1)

# Report periods are three months long and start in March, June, September and December.
PERIOD_ANCHOR = date(2020, 6, 1)
PERIOD_MONTHS = 3

# Sentinels that the source systems use for missing values.
MISSING_TEXT = "#"
MISSING_DATE = "99991231"
MISSING_HEALTH_AGE = "NOT_ENOUGH_DATA"
MISSING_CSV_FIELDS = ("", "NA", "N/A", "NULL", "null", "NaN")
BAD_CLOCK_YEAR = "1970"

# Full exports pass through spreadsheets and pandas, which use additional null markers.
MISSING_EXPORT_FIELDS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A CSV quote that is still unclosed after this many lines is treated as a stray quote.
MAX_RECORD_LINES = 100_000

# The menu of home-screen widgets, whose views do not mean that the app was opened.
WIDGET_MENU = "위젯"

# Membership tiers by rank; a missing tier counts as the lowest.
TIER_RANKS = {"Bronze": 1, "Silver": 2, "Gold": 3, "Platinum": 4, MISSING_TEXT: 1}

# Signup rewards lasted 24 weeks until the cutover day and 12 weeks from then on.
REWARD_CUTOVER = date(2020, 11, 4)
LONG_REWARD_DAYS = 168
SHORT_REWARD_DAYS = 84

# Analysis thresholds, used as job parameter defaults.
MAX_POSTING_LAG_DAYS = 10
HABIT_GAP_DAYS = 5
MIN_PAGE_USERS = 50
MAX_HISTOGRAM_DEPTH = 30
TOP_CATEGORIES = 10
SESSION_GAP_SECONDS = 1800
LOOKBACK_MONTHS = 4
LOOKBACK_TARGET = date(2021, 2, 1)
SEQUENCE_SESSIONS = 30

# Models are trained on the first half of 2020. A label depends on the following month, so testing
# starts two months after training ends to avoid leakage.
LAST_TRAINING_MONTH = date(2020, 6, 1)
TEST_LEAD_MONTHS = 2
FOLDS = 7
