"""SQL fragments shared by the reference queries that state, in plain SQL
over the raw tables, what several jobs return. Tests run them in DuckDB and
compare them with the jobs."""

# The seven cleaning rules as one predicate. A null browser passes, a null
# gender fails; comparisons are exact.
CLEAN_PREDICATE_SQL = """
    date_first_booking IS NOT NULL
    AND age BETWEEN 18 AND 100 AND NOT isnan(age)
    AND gender IS NOT NULL AND gender <> '-unknown-'
    AND first_affiliate_tracked IS NOT NULL
    AND first_browser IS DISTINCT FROM '-unknown-'
    AND country_destination IS NOT NULL
    AND signup_flow IS NOT NULL
"""

CLEAN_SIGNUPS_SQL = f"SELECT * FROM signups WHERE {CLEAN_PREDICATE_SQL}"

# One row per id: rows sharing an id are identical copies.
UNIQUE_SIGNUPS_SQL = "SELECT DISTINCT * FROM signups"
UNIQUE_PROSPECTS_SQL = "SELECT DISTINCT * FROM prospects"

# The category dictionary: per encoded column, its distinct raw values with
# null first, then in code point order, numbered from 0.
DICTIONARY_SQL = """
WITH cells AS (
    SELECT DISTINCT column_name, value FROM (
        SELECT 'gender' AS column_name, gender AS value FROM signups
        UNION ALL SELECT 'signup_method', signup_method FROM signups
        UNION ALL SELECT 'language', language FROM signups
        UNION ALL SELECT 'affiliate_channel', affiliate_channel FROM signups
        UNION ALL SELECT 'affiliate_provider', affiliate_provider FROM signups
        UNION ALL SELECT 'first_affiliate_tracked', first_affiliate_tracked FROM signups
        UNION ALL SELECT 'signup_app', signup_app FROM signups
        UNION ALL SELECT 'first_device_type', first_device_type FROM signups
        UNION ALL SELECT 'first_browser', first_browser FROM signups
        UNION ALL SELECT 'country_destination', country_destination FROM signups
    )
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS FIRST) - 1 AS INTEGER) AS code
FROM cells
"""
