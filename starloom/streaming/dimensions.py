"""Dimensions kept current while source rows stream in.

* :func:`stream_distinct` keeps distinct rows with Spark's streaming
  de-duplication.  Its state holds every distinct row seen (no watermark:
  a repeat may arrive at any time), so use the RocksDB state store provider
  for large dimensions.  The Parquet file sink commits each batch exactly
  once through its metadata log.
* :func:`stream_keyed_dimension` gives each new member the next unused key
  when its first row arrives.  Each micro-batch finds members not in the
  dimension as of the earlier batches, numbers them after the largest key in
  arrival order, and overwrites its own folder ``batch_id=<n>``; a replayed
  batch therefore rewrites the same keys, and keys once given never change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import arrival_struct
from starloom.operators.keys import gapless_key
from starloom.session import load_if_present
from starloom.sources.csv import POSITION_COLUMN
from starloom.streaming.ingest import BATCH_COLUMN
from starloom.streaming.state import start_with_state_partitions

_FIRST = "__sl_first"


def stream_distinct(
    stream: DataFrame,
    columns: Sequence[str],
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Continuously write the distinct rows of ``stream`` over ``columns`` to ``target_dir``.

    ``state_partitions`` fixes the de-duplication state's partition count at
    the query's first start (see :mod:`starloom.streaming.state`).
    """
    writer = (
        stream.select(*columns)
        .dropDuplicates(list(columns))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", target_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(writer, stream.sparkSession, state_partitions)


def _previous_members(spark: SparkSession, target_dir: str, batch_id: int) -> DataFrame | None:
    existing = load_if_present(spark.read.format("parquet"), target_dir)
    if existing is None:
        return None
    return existing.filter(F.col(BATCH_COLUMN) < F.lit(batch_id)).drop(BATCH_COLUMN)


def _keyed_batch_writer(
    members: Sequence[str], order_by: Sequence[str], key: str, target_dir: str
):
    members = list(members)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if POSITION_COLUMN in order_by and POSITION_COLUMN not in batch.columns:
            # Streams cannot number rows; inside a batch each file is read by
            # one task, so this number increases along every file.
            batch = batch.withColumn(POSITION_COLUMN, F.monotonically_increasing_id())
        firsts = batch.groupBy(*members).agg(F.min(arrival_struct(*order_by)).alias(_FIRST))
        previous = _previous_members(spark, target_dir, batch_id)
        offset = 0
        if previous is not None:
            known = previous.select(*[F.col(c).alias(f"__sl_k_{c}") for c in members])
            cond = None
            for c in members:
                term = F.col(c).eqNullSafe(F.col(f"__sl_k_{c}"))
                cond = term if cond is None else cond & term
            firsts = firsts.join(known, cond, "left_anti")
            # One number reaches the driver: the largest key given so far.
            offset = previous.agg(F.max(key)).first()[0] or 0
        keyed = gapless_key(firsts, [_FIRST], key, start=offset + 1).select(*members, key)
        keyed.write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def stream_keyed_dimension(
    stream: DataFrame,
    members: Sequence[str],
    order_by: Sequence[str],
    key: str,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain a first-appearance keyed dimension of ``members`` from ``stream``."""
    writer = stream.writeStream.foreachBatch(
        _keyed_batch_writer(members, order_by, key, target_dir)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_keyed_dimension(spark: SparkSession, target_dir: str, members: Sequence[str], key: str) -> DataFrame:
    """The dimension as of the last committed batch: members and key."""
    return spark.read.parquet(target_dir).select(*members, key)
