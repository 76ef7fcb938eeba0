"""Space-separated text tables with a header, quoted strings and dates, and NA for missing values.

Strings and dates are written in double quotes (an embedded quote or backslash
is escaped with a backslash); numbers are written bare with full precision
(shortest round-trip form), so reading back with the declared schema gives the
same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NA = "NA"
ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def _on_one_line(value: F.Column) -> F.Column:
    """Text without line breaks, tabs or lone backslashes, and with the word NA told from a missing value."""
    for char, escape in ESCAPES.items():
        value = F.replace(value, F.lit(char), F.lit(escape))
    return F.when(value == NA, "\\" + NA).otherwise(value)


def _restored(value: F.Column) -> F.Column:
    value = F.when(value == "\\" + NA, NA).otherwise(value)
    for char, escape in reversed(ESCAPES.items()):
        value = F.replace(value, F.lit(escape), F.lit(char))
    return value


def _quoted(col: str) -> F.Column:
    value = _on_one_line(F.col(col).cast("string"))
    escaped = F.regexp_replace(F.regexp_replace(value, r"\\", r"\\\\"), '"', r'\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as text files under ``path`` (one header line per file).

    Each row is formatted into one line by Spark expressions and written as a
    single-column table whose name is the header line, so no field is quoted
    twice and numbers stay bare.
    """
    fields = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.DateType, T.TimestampType)):
            value = _quoted(f.name)
        else:
            value = F.col(f.name).cast("string")
        fields.append(F.coalesce(value, F.lit(NA)))
    header = " ".join(df.columns)
    (df.select(F.concat_ws(" ", *fields).alias(header)).write.mode("errorifexists")
     .option("header", True).option("sep", "\t").option("quote", "\u0000").option("escapeQuotes", False)
     .csv(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text files written by :func:`write_table` with the declared ``schema``."""
    rows = (spark.read.schema(schema).option("header", True).option("sep", " ").option("quote", '"')
            .option("escape", "\\").option("nullValue", NA).option("mode", "FAILFAST").csv(path))
    return rows.withColumns({f.name: _restored(F.col(f.name)) for f in schema.fields if isinstance(f.dataType, T.StringType)})


def assert_same_rows(a: DataFrame, b: DataFrame) -> None:
    """Raise if the two tables differ as multisets of rows."""
    missing = a.exceptAll(b).limit(1).count()
    extra = b.exceptAll(a).limit(1).count()
    if missing or extra:
        raise ValueError("text round trip changed the rows")
