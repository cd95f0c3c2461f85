"""Intermediate tables and running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import new_work_dir


#: A step over the record batches of a partition.
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read one durable copy: nothing is computed twice, and lost
    executors cost only the tasks that they ran.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(
    df: DataFrame, value: str, before: str, purpose: str, made_by: tuple[Batches, T.StructType] | None = None
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that lie ahead.

    Rows count in the order in which they lie: partition by partition.  The
    first pass writes each partition with its own running sums; the totals of
    the partitions, one row for each, then shift them.

    ``made_by`` may give a step that makes the rows out of ``df``, and their schema.
    It runs in the same Python worker as the sums, so a task needs the memory of one.
    """
    step, made = made_by or (iter, df.schema)
    schema = T.StructType([*made.fields, T.StructField("__part", T.IntegerType()), T.StructField("__local", T.LongType())])
    at = made.fieldNames().index(value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in step(batches):
            sizes = batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = total + np.cumsum(sizes)
            total = int(sums[-1]) if len(sums) else total
            more = [pa.array(np.full(len(sizes), part, dtype=np.int32)), pa.array(sums - sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=schema.names)

    rows = staged(df.mapInArrow(run, schema), purpose)
    totals = rows.groupBy("__part").agg(F.sum(value).alias("__sum"))
    ahead = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shift = totals.select("__part", F.coalesce(F.sum("__sum").over(ahead), F.lit(0)).alias("__shift"))
    # One row for each partition, however many rows these hold.
    return rows.join(F.broadcast(shift), "__part").select(
        *made.fieldNames(), (F.col("__local") + F.col("__shift")).cast("long").alias(before)
    )
