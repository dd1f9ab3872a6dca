"""DataFrame-in, DataFrame-out operators over sign-ups and session logs."""
