"""CSV exports: nothing is lost, and unreadable cells are found."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import types as T

from wayfare.plans.signup_tables import ingest_csv
from wayfare.schema import SIGNUP_COLUMNS, SIGNUP_SCHEMA
from wayfare.sources.csv_export import read_cells, split_readable, write_csv

FIELDS = {"id": T.StringType(), "day": T.DateType(), "n": T.LongType(), "small": T.IntegerType(), "x": T.DoubleType(), "note": T.StringType()}
SCHEMA = T.StructType([T.StructField(*field) for field in FIELDS.items()])
# Made-up texts that CSV readers often get wrong.
TEXTS = [None, "", " ", 'say "hi"', '"', '""', "a,b", "a\\", '\\"', "two\nlines", "two\r\nlines", "\ttab ", "#", "NaN", "null", "é ", "'", "\\N", ",\n\"", "\r"]


def test_texts_and_numbers_survive(spark):
    folder = f"{tempfile.mkdtemp(prefix='wayfare-csv-')}/export"
    day = dt.date(2014, 3, 1)
    rows = [(f"k{i}", day, 2**60 + i, -i, x, text) for i, (text, x) in enumerate(zip(TEXTS, [0.1, math.nan, 1e300, math.inf, None] * 4))]
    rows += [(text, None, None, None, None, None) for text in TEXTS]
    write_csv(spark.createDataFrame(rows, SCHEMA).select("note", "x", "small", "n", "day", "id"), folder)
    good, bad = split_readable(read_cells(spark, folder), SCHEMA)
    assert bad.count() == 0
    assert sorted(map(repr, map(tuple, good.collect()))) == sorted(map(repr, rows))


def test_unreadable_cells_are_quarantined_by_name(spark):
    folder = tempfile.mkdtemp(prefix="wayfare-csv-")
    lines = ["n,id,day,small,x,note,more", "1,a,2014-02-28,2,1.5,ok,", "x,b,2014-02-30,2,1.5,,", "1,c,2014-02,99999999999,12d,,", '1,d,,,"",,', "1,e"]
    with open(os.path.join(folder, "part.csv"), "w") as file:
        file.write("\n".join(lines))
    good, bad = split_readable(read_cells(spark, folder), SCHEMA)
    assert [r.id for r in good.collect()] == ["a"]
    found = {r.id: r.unreadable for r in bad.collect()}
    assert found["b"] == ["day", "n"] and found["c"] == ["day", "small", "x"] and found["d"] == ["x"] and len(found["e"]) == 1
    with pytest.raises(ValueError, match="note"):
        split_readable(read_cells(spark, folder).drop("note"), SCHEMA)


def test_sign_ups_come_back_from_an_export(spark, odd):
    signups = spark.read.parquet(f"{odd}/signups.parquet")
    folder = tempfile.mkdtemp(prefix="wayfare-csv-")
    write_csv(signups.select(*sorted(SIGNUP_COLUMNS, reverse=True)), f"{folder}/export")
    users = ingest_csv(spark, f"{folder}/export", f"{folder}/out")
    assert users.schema == SIGNUP_SCHEMA
    assert sorted(map(repr, users.collect())) == sorted(map(repr, signups.select(*SIGNUP_COLUMNS).collect()))
    assert spark.read.parquet(f"{folder}/out/quarantine").count() == 0
