"""Exact duplicates, found as batches arrive.

Texts are equal when they agree after all ASCII white space is deleted.  What
earlier batches brought is an immutable snapshot: one row for each distinct
text, and one binary-fuse filter for each range of digests.  A new batch is
first grouped by itself; its distinct digests are then screened by the filters.
Only those that pass are joined with the snapshot's rows, where the SHA-256
digest of the text without white space decides.  Everything else is new.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import fuse_filter
from starloom.llm.staging import staged

#: Distinct texts that one filter holds, about.
FILTER_KEYS = 10_000


def text_digests(docs: DataFrame, doc_id: str, text: str, *others: str) -> DataFrame:
    """``(doc_id, n_chars, text_sha256)`` and ``others`` of every row; null text counts as empty.

    ``n_chars`` counts the code points of the text as it is, the digest is that
    of the text without white space.
    """
    body = F.coalesce(text, F.lit(""))
    bare = F.translate(body, " \t\n\x0b\f\r", "")
    return docs.select(F.col(doc_id).alias("doc_id"), F.length(body).cast("long").alias("n_chars"), F.sha2(bare, 256).alias("text_sha256"), *others)


def _best() -> Column:
    """Most code points first, then the smallest id; an id is preferred to none."""
    return F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))


def _screen_key() -> Column:
    return F.xxhash64("text_sha256")


def build_filters(snapshot: DataFrame, n_filters: int) -> DataFrame:
    """``(part, filter)``: a filter for each part of the snapshot's digests."""

    def build(rows: pa.Table) -> pa.Table:
        keys = np.unique(rows.column("key").to_numpy()).view(np.uint64)
        return pa.table({"part": rows.column("part").slice(0, 1), "filter": pa.array([fuse_filter.build(keys)], pa.binary())})

    keys = snapshot.select(F.pmod(_screen_key(), F.lit(n_filters)).alias("part"), _screen_key().alias("key"))
    return keys.groupBy("part").applyInArrow(build, "part long, filter binary")


def screen(distinct: DataFrame, filters: DataFrame, n_filters: int) -> DataFrame:
    """The rows of ``distinct`` whose digest a filter may hold."""

    def check(rows: pa.Table, held: pa.Table) -> pa.Table:
        digests = rows.column("text_sha256")
        if not held.num_rows or not rows.num_rows:
            return pa.table({"text_sha256": digests.slice(0, 0)})
        keys = rows.column("key").to_numpy().view(np.uint64)
        return pa.table({"text_sha256": digests.filter(pa.array(fuse_filter.contains(held.column("filter")[0].as_py(), keys)))})

    keyed = distinct.select(F.pmod(_screen_key(), F.lit(n_filters)).alias("part"), _screen_key().alias("key"), "text_sha256")
    return keyed.groupBy("part").cogroup(filters.groupBy("part")).applyInArrow(check, "text_sha256 string")


def merge_batch(snapshot: DataFrame | None, digests: DataFrame) -> DataFrame:
    """The snapshot after a batch: ``(text_sha256, best, group_size)`` for each distinct text."""
    # Copies within the batch meet here; each task sends a digest once.
    batch = staged(digests.groupBy("text_sha256").agg(_best().alias("best"), F.count("*").alias("group_size")), "batch")
    if snapshot is None:
        return batch
    n_filters = max(1, -(-snapshot.count() // FILTER_KEYS))
    known = staged(screen(batch, build_filters(snapshot, n_filters), n_filters), "screened")
    touched = batch.join(known, "text_sha256", "left_semi")
    new = batch.join(known, "text_sha256", "left_anti")
    both = snapshot.join(touched.select("text_sha256", F.col("best").alias("b"), F.col("group_size").alias("n")), "text_sha256", "full_outer")
    merged = both.select("text_sha256", F.least("best", "b").alias("best"), (F.coalesce("group_size", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("group_size"))
    return staged(merged.union(new), "snapshot")


def exact_duplicates(batches: Sequence[DataFrame]) -> DataFrame:
    """One row for each row of the batches of ``text_digests``, which arrive in this order.

    ``(doc_id, keep_id, group_size, kept, text_sha256, n_chars)``: of equal texts, the row
    with the most code points stays, then the one with the smallest ``doc_id``.
    Of rows that tie in both, exactly one is marked as kept.  An empty table
    gives no rows.
    """
    snapshot = None
    for batch in batches:
        snapshot = merge_batch(snapshot, batch)
    rows = batches[0]
    for batch in batches[1:]:
        rows = rows.union(batch)
    verdict = snapshot.select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"), (-F.col("best.less")).alias("keep_chars"))
    # Rows that repeat an id and a text are one row with a count until the end.
    same = rows.groupBy("doc_id", "n_chars", "text_sha256").agg(F.count("*").alias("n"))
    first = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return (
        same.join(verdict, "text_sha256")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
        .select("doc_id", "keep_id", "group_size", (first & (F.col("copy") == 1)).alias("kept"), "text_sha256", "n_chars")
    )


def arrival_batches(digests: DataFrame, n: int = 2) -> list[DataFrame]:
    """Deal a table that came in one piece into ``n`` batches by a hash of the id."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(n))
    return [digests.where(part == i) for i in range(n)]
