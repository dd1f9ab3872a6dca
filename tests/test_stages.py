"""The pyspark.ml stages save, load and reproduce their outputs."""

from __future__ import annotations

import tempfile


def test_command_line_lists_and_runs_jobs(spark, sf001, capsys):
    from wayfare.__main__ import available_jobs, main

    jobs = available_jobs()
    assert "tree_destination" in jobs and "session_windows" in jobs and "stream_clean_signups" in jobs
    assert "run_destination_model" not in jobs and "tree_destination_report" not in jobs
    assert main(["class_counts_raw", sf001, "--show", "3"]) == 0
    assert "country_destination" in capsys.readouterr().out
