"""Helpers that the operators of this subpackage share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_folder

#: So many file names are sent to every executor (about 20 MB); more are joined by shuffling.
BROADCAST_FILES = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Cuts the lineage and survives the loss of executors, and whatever follows
    sees the same rows however often it runs.
    """
    path = fresh_folder(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Every row of ``docs``, a table read from files, as ``row`` (a struct of its columns)
    with a ``row_key`` of its own.

    The key counts the files by name and the rows within each, so every read of the
    same files gives a row the same key, whatever its columns are called or hold.
    """
    placed = docs.select(F.struct("*").alias("row"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"))
    paths = placed.select("path").distinct()
    files = written(paths.select("path", (F.row_number().over(Window.orderBy("path")) - 1).cast("long").alias("file")), "files")
    if files.count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    return placed.join(files, "path").select("row", (F.shiftleft("file", 40) + F.col("place")).alias("row_key"))


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """Bytes of all texts together; operators derive their number of partitions from it."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def table_of(schema: str, **columns) -> pa.Table:
    """An Arrow table for a Spark schema given as ``"name type, ..."``."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "string": pa.string(),
             "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()),
             "array<binary>": pa.list_(pa.binary())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array(columns[name], kinds[kind]) for name, kind in fields], names=[name for name, _ in fields])


def matrix_of(column: pa.Array | pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    """Equal-length lists of numbers, none of them null, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), kind)
