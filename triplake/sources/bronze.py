"""Bronze CSV folder: headed trip files as exported from the source system.

Spark's CSV reader splits the folder across tasks, drops the first line of
each file (the header), skips blank lines, honours double-quote quoting
and CRLF endings, and binds cells by position. Cells are read as text and
numeric cells converted strictly afterwards, so ``' 12.5 '`` is 12.5 while
``'12,5'``, ``'$7.00'`` and full-width digits are null; text cells keep
their spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.numbers import strict_double
from triplake.schema import TEXT_FIELDS, TRIP_FIELDS, TRIP_TEXT_SCHEMA


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
    )


def read_bronze_text(spark: SparkSession, path: str) -> DataFrame:
    """Bronze rows with every trip cell as text (missing and empty cells null)."""
    return _csv_reader(spark).schema(TRIP_TEXT_SCHEMA).option("enforceSchema", True).csv(path)


def read_bronze_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bronze trips under the declared trip schema; bad cells become null,
    every data line gives one row (a repeated header is a row keyed 'key')."""
    cells = read_bronze_text(spark, path)
    return cells.select(
        *[(F.col(f) if f in TEXT_FIELDS else strict_double(F.col(f))).alias(f) for f in TRIP_FIELDS]
    )


def read_bronze_cells(spark: SparkSession, path: str) -> DataFrame:
    """Bronze rows as text cells named by the files' header line.

    A leading byte-order mark is not part of the first name. The files of
    one bronze folder share a header.
    """
    cells = _csv_reader(spark).option("inferSchema", False).csv(path)
    names = [c.lstrip("\ufeff").rstrip("\r") for c in cells.columns]
    return cells.toDF(*names)
