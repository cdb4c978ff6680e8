"""Active traders over days, weeks and months, from one stored summary per day.

A summary is a sketch of the day's distinct addresses, at most 16 KB however many
there are. Sketches of several days merge into that of the whole period, so an address
active on many days counts once and no report reads the fills again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Registers of a sketch as a power of two: a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14
PERIODS = {"traders_1d": 1, "traders_7d": 7, "traders_30d": 30}


def store_daily_traders(legs: DataFrame, path: str) -> None:
    """Write the summary of every day with legs, replacing only those days below ``path``.

    ``legs`` must hold all legs of the days that it touches; legs without time are left out."""
    (
        legs.where(F.col("block_time").isNotNull())
        .groupBy(F.to_date("block_time").alias("day"))
        .agg(F.hll_sketch_agg("address", SKETCH_LOG_SIZE).alias("sketch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def traders_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct traders in the periods that end with each stored day."""
    days = spark.read.schema("sketch binary, day date").parquet(path)
    longest = max(PERIODS.values())
    reach = days.select("sketch", F.posexplode(F.sequence("day", F.date_add("day", longest - 1))).alias("age", "end"))
    merged = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < length, F.col("sketch")))).cast("double").alias(name)
        for name, length in PERIODS.items()
    ]
    # Only days with trades of their own end a period.
    return reach.groupBy("end").agg(F.min("age").alias("newest"), *merged).where("newest = 0").select(
        F.col("end").cast("timestamp_ntz").alias("day"), *PERIODS
    )
