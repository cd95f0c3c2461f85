"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document's virtual finish time
is the number of its source's words up to its end, divided by the source's
target.  Served in order of finish time until the budget is used up, every
source gets its target, whatever the sizes of its documents.  A source whose
target is larger than itself passes through its queue again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.staging import running_total, staged

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes.  No target exceeds ``max_repeats`` times its source;
    what is cut off goes to the others by weight, until none is above.
    """
    by_source = staged(sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size")), "sources")
    # One row for each source: the window is bounded by their number.
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    # A source is full when its cap is at most its share of what the sources of
    # smaller caps (in relation to weight) leave over.
    cap = F.col("source_size") * float(max_repeats)
    ranked = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    ahead, behind = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(ahead), F.lit(0.0))) / F.sum("weight").over(behind)
    filled = weighed.withColumn("level", level).withColumn("full", cap / F.col("weight") <= F.col("level"))
    # Once a source is not full, none after it is, and all of them share its level.
    open_level = F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), "level"))).over(everything)["level"]
    return filled.select("source", "source_size", F.when(F.col("full"), cap).otherwise(F.col("weight") * open_level).alias("target"))


def mix_sources(docs: DataFrame, key: Sequence[str], source: str, size: str, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """``key``, ``source`` and ``size`` of every row with ``source_size``, ``target`` and ``taken``.

    ``taken`` is the number of words that the mix takes, repeats counted: at most
    ``max_repeats`` times the size.  It is a multiple of the size but for the one
    document of each source in which its target ends.  ``key`` names columns that, with the
    size, tell rows apart; they seed the shuffle, so reruns agree.  Null is a
    source like any other, and a null size counts as 0.
    """
    rows = docs.select(*key, F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = staged(rows, "sizes")
    targets = staged(source_targets(rows.select("source", "size"), weights, max_repeats), "targets")
    # Sources lie one after the other, each shuffled; a large one spans many partitions.
    shuffled = [F.col("source").isNull(), F.col("source"), F.xxhash64(F.lit(seed), *key, "size"), *map(F.col, key), F.col("size")]
    queued = running_total(rows.repartitionByRange(*shuffled).sortWithinPartitions(*shuffled), "size", "ahead", "queues")
    order = Window.orderBy(F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = targets.withColumn("start", F.coalesce(F.sum("source_size").over(order), F.lit(0)))

    joined = queued.join(starts, queued.source.eqNullSafe(starts.source)).drop(starts.source)
    budget = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    passes = F.explode(F.sequence(F.lit(0), F.least(F.lit(max_repeats - 1), F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).cast("int")))
    served = joined.where("size > 0").withColumn("pass", passes)
    # Where the source's target ends within a document, only the part before counts.
    begin = F.col("pass") * F.col("source_size") + F.col("ahead") - F.col("start")
    served = served.withColumn("begin", begin).withColumn("words", F.least("size", F.floor(F.col("target") - F.col("begin"))))
    served = served.where("words > 0").withColumn("finish", (F.col("begin") + F.col("words")) / F.col("target"))
    served = served.select(*key, "size", "source", "pass", "words", "finish")
    by_finish = ["finish", "source", *key, "size", "pass"]
    served = running_total(served.repartitionByRange(*by_finish).sortWithinPartitions(*by_finish), "words", "served", "served")
    within = F.greatest(F.lit(0), F.least("words", F.lit(budget) - F.col("served")))

    # Rows that agree in key, source and size are alike, and share what was taken.
    alike = [*key, "size", "source"]
    taken = served.groupBy(*alike).agg(F.sum(within).alias("all"))
    rows = joined.groupBy(*alike, "source_size", "target").agg(F.count("*").alias("rows")).alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in alike]
    shared = rows.join(taken.alias("t"), same, "left").select("r.*", F.coalesce("all", F.lit(0)).alias("all"))
    shared = shared.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    part = F.floor((F.col("all") + F.col("rows") - F.col("row")) / F.col("rows")).cast("long")
    return shared.select(*key, "source", "size", "source_size", "target", part.alias("taken"))
