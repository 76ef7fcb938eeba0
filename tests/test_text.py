"""Space-separated text tables survive a write and read-back unchanged."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelcast.sources import text


def test_round_trip_with_awkward_values(spark):
    # Made-up rows with quotes, backslashes, spaces, empty strings and NULLs.
    rows = [(1, 'Agravo "interno"', dt.date(2016, 1, 1), 0.1 + 0.2, None),
            (2, "C:\\pasta com espaço", dt.date(2016, 2, 1), 1e-300, 123456789.123456789),
            (3, "", None, -0.0, float("1e20")),
            (4, None, dt.date(2017, 12, 1), None, 1.0)]
    df = spark.createDataFrame(rows, "court_id long, series string, ds date, y double, yhat double")
    path = os.path.join(tempfile.mkdtemp(prefix="text-test-"), "out")
    text.write_table(df, path)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".csv"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert lines[0] == "court_id series ds y yhat"
    assert '1 "Agravo \\"interno\\"" "2016-01-01" 0.30000000000000004 NA' in lines
    back = text.read_table(spark, path, df.schema)
    text.assert_same_rows(df, back)
    assert back.where(F.col("series").isNull()).count() == 1


def test_words_and_characters_that_the_format_uses(spark):
    rows = [("NA",), (None,), ("\\NA",), ("a\tb\nc\rd",), ("\\n \\b",), (" NA ",)]
    df = spark.createDataFrame(rows, "series string")
    path = os.path.join(tempfile.mkdtemp(prefix="text-test-"), "out")
    text.write_table(df, path)
    text.assert_same_rows(df, text.read_table(spark, path, df.schema))
