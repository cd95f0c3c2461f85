"""Starting stateful streaming queries with a chosen number of state partitions."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_state_partitions(
    writer: DataStreamWriter, spark, state_partitions: int | None
) -> StreamingQuery:
    """Start ``writer``; stateful operators get ``state_partitions`` partitions.

    A streaming query fixes its state partition count at its first start,
    from the session's shuffle partitions, and keeps it in its checkpoint.
    Every micro-batch commits one state store per partition and operator, so
    a count sized for the state (not for batch jobs) keeps batches quick.
    ``None`` keeps the session's setting.
    """
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
