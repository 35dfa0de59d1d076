"""A bounded sample of labelled texts for fitting a classifier on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A text longer than this never enters a sample, which bounds its size in bytes.
SAMPLE_TEXT_BYTES = 200_000
# Parts in which the rows of one label are ranked before they meet.
PARTS = 32


def first_of_each(labels: DataFrame, per_label: int) -> DataFrame:
    """The ``per_label`` rows ``id, label`` of each label that come first in a
    random order. No task ranks all rows of a frequent label."""
    order = [F.xxhash64("id", F.lit(17)), F.col("id")]
    rows = labels.select("id", "label", F.pmod(F.xxhash64("id", F.lit(18)), F.lit(PARTS)).alias("part"))
    for group in (["label", "part"], ["label"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= per_label)
    return rows.select("id", "label")


def labelled_sample(texts: DataFrame, labels: DataFrame, per_label: int) -> pa.Table:
    """At most ``per_label`` random texts of each label, as ``text, label``.

    ``texts`` holds ``id, text``; ``labels`` holds ``id, label`` and decides
    which rows may be learnt from. Null labels and null texts are left out.
    The choice depends on ids alone and is the same in every run.
    """
    usable = texts.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    chosen = first_of_each(labels.where("label is not null").join(usable.select("id"), "id"), per_label)
    # At most per_label rows for each label, so it is safe to broadcast.
    return texts.join(F.broadcast(chosen), "id").orderBy("id").select("text", "label").toArrow()
