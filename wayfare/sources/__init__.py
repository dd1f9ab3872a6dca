"""Reading sign-up exports and session logs, binding schemas, ingest checks
and versioned keyed tables."""
