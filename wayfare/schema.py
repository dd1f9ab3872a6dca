"""Column names, types and fixed values of the sign-up data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a sign-up export, in export order, with the types they
# are stored with.
SIGNUP_FIELDS = [
    ("id", T.StringType()),
    ("date_account_created", T.DateType()),
    ("timestamp_first_active", T.LongType()),
    ("date_first_booking", T.DateType()),
    ("gender", T.StringType()),
    ("age", T.DoubleType()),
    ("signup_method", T.StringType()),
    ("signup_flow", T.IntegerType()),
    ("language", T.StringType()),
    ("affiliate_channel", T.StringType()),
    ("affiliate_provider", T.StringType()),
    ("first_affiliate_tracked", T.StringType()),
    ("signup_app", T.StringType()),
    ("first_device_type", T.StringType()),
    ("first_browser", T.StringType()),
    ("country_destination", T.StringType()),
]

SIGNUP_COLUMNS = [name for name, _ in SIGNUP_FIELDS]

# Export schema: dates are calendar dates.
SIGNUP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SIGNUP_FIELDS])

# Record schema: the same columns with both dates as timestamps (midnight UTC).
SIGNUP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampType() if isinstance(t, T.DateType) else t, True)
        for n, t in SIGNUP_FIELDS
    ]
)

# Prospects carry every sign-up column except the label.
PROSPECT_SCHEMA = T.StructType([f for f in SIGNUP_SCHEMA.fields if f.name != "country_destination"])

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("action_type", T.StringType(), True),
        T.StructField("action_detail", T.StringType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("secs_elapsed", T.DoubleType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)
SESSION_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]

KEY = "id"
LABEL = "country_destination"

# Category columns used as model features, in layout order.
CATEGORY_FEATURES = [
    "gender",
    "signup_method",
    "language",
    "affiliate_channel",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
]

# Columns the category dictionary numbers: the features and the label.
ENCODED_COLUMNS = CATEGORY_FEATURES + [LABEL]

# Sentinel the export uses for an unknown gender or browser.
UNKNOWN = "-unknown-"

# Label value of users who never booked ("no destination found").
NO_BOOKING = "NDF"
