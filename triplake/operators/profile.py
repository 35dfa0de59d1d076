"""A profile of trip fields: how complete, varied and spread out they are.

Quantiles are exact. Values are counted first, and the counts are then sorted
across all tasks by range: each task numbers its own stretch of values, and the
totals of the stretches before it, one row each, give the place among all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.schema import DOUBLE_FIELDS, TEXT_FIELDS, TRIP_FIELDS
from triplake.session import written

QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _is_finite(v: str) -> Column:
    return F.coalesce(~F.isnan(v) & (F.abs(F.col(v)) < F.lit(float("inf"))), F.lit(False))


def exact_quantiles(counts: DataFrame, group: str, quantiles: dict[str, float]) -> DataFrame:
    """Quantiles of each ``group`` from ``value`` and its number of rows ``n``,
    interpolated linearly between the two nearest of the sorted rows."""
    # Written, so that a value's part stays the same in both uses.
    parts = written(counts.repartitionByRange(group, "value").withColumn("part", F.spark_partition_id()), "sorted-values")
    sums = parts.groupBy(group, "part").agg(F.sum("n").alias("rows"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy(group)).alias("total"))
    within = Window.partitionBy(group, "part").orderBy("value")
    placed = parts.join(before, [group, "part"]).withColumn("upto", F.col("before") + F.sum("n").over(within))

    def at(p: float) -> Column:
        place = F.lit(p) * (F.col("total") - 1)
        value = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("value")))
        low, high = value(F.floor(place)), value(F.ceil(place))
        return low + F.max(place - F.floor(place)) * (high - low)

    return placed.groupBy(group).agg(*[at(p).alias(name) for name, p in quantiles.items()])


def profile_trips(trips: DataFrame) -> DataFrame:
    """One row per trip field, also for an empty table.

    All fields: rows, null rows and different values (NaN is one value).
    Number fields: values that are not finite, and smallest, largest, mean,
    standard deviation and quartiles of the finite ones. Text fields:
    shortest and longest text in characters.
    """
    name, spark = "column_name", trips.sparkSession
    numbers = trips.select(*DOUBLE_FIELDS).unpivot([], DOUBLE_FIELDS, name, "value")
    texts = trips.select(*TEXT_FIELDS).unpivot([], TEXT_FIELDS, name, "value")
    rows = [F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("value").isNull()).alias("null_rows")]
    finite = F.when(_is_finite("value"), F.col("value"))
    spread = numbers.groupBy(name).agg(
        *rows,
        F.count_if(F.col("value").isNotNull() & finite.isNull()).alias("not_finite_rows"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        F.avg(finite).alias("mean"),
        F.stddev_samp(finite).alias("stddev"),
    )
    length = F.length("value")
    lengths = texts.groupBy(name).agg(*rows, F.min(length).alias("min_length"), F.max(length).alias("max_length"))

    counted = [v.where("value is not null").groupBy(name, "value").agg(F.count(F.lit(1)).alias("n")) for v in (numbers, texts)]
    distinct = reduce(DataFrame.unionByName, [c.groupBy(name).agg(F.count(F.lit(1)).alias("distinct_values")) for c in counted])
    quartiles = exact_quantiles(counted[0].where(_is_finite("value")), name, QUANTILES)

    fields = spark.range(1).select(F.explode(F.array(*map(F.lit, TRIP_FIELDS))).alias(name))
    joined = fields.join(spread.unionByName(lengths, allowMissingColumns=True), name, "left").join(distinct, name, "left").join(quartiles, name, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_rows", "null_rows", "distinct_values")]
    not_finite = F.when(F.col(name).isin(DOUBLE_FIELDS), F.coalesce("not_finite_rows", F.lit(0))).alias("not_finite_rows")
    return joined.select(name, *counts, not_finite, "min_value", "q1", "median", "q3", "max_value", "mean", "stddev", "min_length", "max_length")
