"""Threshold routing of readings into branches, side outputs and merges.

A branch is a tag column; each output is one filter of the tagged frame, so
writing all outputs partitioned by the tag reads the input once.  In Spark
``NaN > 35`` is true, so null and NaN temperatures are routed to no branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.render import sensor_reading

HIGH, LOW = "high", "low"


def branch(value: str = "temperature", threshold: float = 35.0):
    v = F.col(value)
    numeric = v.isNotNull() & ~F.isnan(v)
    return F.when(numeric & (v > threshold), F.lit(HIGH)).when(
        numeric & (v <= threshold), F.lit(LOW)
    )


def split_threshold(df: DataFrame, threshold: float = 35.0, value: str = "temperature") -> DataFrame:
    """Tag every numeric reading ``high`` (above threshold) or ``low``; drop the rest."""
    tagged = df.select(branch(value, threshold).alias("branch"), "*")
    return tagged.where(F.col("branch").isNotNull())


def branches(df: DataFrame, threshold: float = 35.0, value: str = "temperature") -> dict[str, DataFrame]:
    """The high and low branches as separate frames, without the tag."""
    tagged = split_threshold(df, threshold, value)
    return {b: tagged.where(F.col("branch") == b).drop("branch") for b in (HIGH, LOW)}


def side_output_labels(df: DataFrame, threshold: float = 35.0) -> DataFrame:
    """``high-`` or ``low-`` followed by the rendered reading, per numeric reading."""
    tagged = split_threshold(df, threshold)
    return tagged.select(
        "branch", "seq", F.concat(F.col("branch"), F.lit("-"), sensor_reading()).alias("line")
    )


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge frames of one shape, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


STATUS = {HIGH: "high temp warning", LOW: "normal"}


def status_co_map(high: DataFrame, low: DataFrame) -> DataFrame:
    """Map two differently shaped tables to (seq, sensor_id, temperature, status)."""
    columns = ["seq", "sensor_id", "temperature"]
    warn = high.select(*columns, F.lit(STATUS[HIGH]).alias("status"))
    return warn.unionByName(low.select(*columns, F.lit(STATUS[LOW]).alias("status")))


def status_by_branch(tagged: DataFrame) -> DataFrame:
    """:func:`status_co_map` for the branches of one table, as :func:`split_threshold` tags them."""
    status = F.when(F.col("branch") == HIGH, STATUS[HIGH]).otherwise(STATUS[LOW])
    return tagged.select("seq", "sensor_id", "temperature", status.alias("status"))


def double_positive(df: DataFrame, value: str = "quantity") -> DataFrame:
    """Twice the value when positive, else zero; null stays null."""
    v = F.col(value)
    return df.select("seq", value, F.when(v > 0, v * 2).when(v.isNotNull(), F.lit(0)).cast("int").alias("doubled"))
