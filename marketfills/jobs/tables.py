"""Materialised trades, Parquet exports and ad-hoc SQL over the views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.trades import TRADE_COLUMNS, matched_trades

DEFAULT_SQL_LIMIT = None


def materialize_trades(trades: DataFrame, path: str, drop_unmatched: bool = False) -> dict:
    """Replace the stored trades table with the live view.

    Rows are laid out by UTC day (a partition column) and sorted by token
    within each file, so day filters prune directories and token filters skip
    row groups by their statistics. Range partitioning on (day, token, block)
    keeps tasks even when one token holds a large share of a day. The counts
    are read back from the written table.
    """
    rows = matched_trades(trades) if drop_unmatched else trades
    out = (
        rows.withColumn("day", F.to_date("block_time"))
        .repartitionByRange("day", "token_id", "block_number")
        .sortWithinPartitions("day", "token_id", "block_number", "log_index")
    )
    out.write.mode("overwrite").partitionBy("day").parquet(path)
    got = trades.sparkSession.read.schema(out.schema).parquet(path).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("unmatched_market")).alias("unmatched")
    ).first()
    return {"rows": int(got["rows"]), "unmatched": int(got["unmatched"])}


def read_materialized(spark, path: str, schema) -> DataFrame:
    """The stored trades table in the view's columns; ``schema`` lets it be empty."""
    return spark.read.schema(schema).parquet(path).select(*TRADE_COLUMNS)


def export_parquet(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as a ZSTD Parquet dataset ``out_dir/<name>``,
    replacing an earlier export, and report the rows read back."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "name string, rows long")


def sql_over_views(spark, query: str, limit: int | None = DEFAULT_SQL_LIMIT) -> DataFrame:
    """Run caller SQL against the registered views; ``limit`` keeps the first rows only."""
    df = spark.sql(query)
    return df.limit(limit) if limit else df
