"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A text is a set of five-word shingles.  In each signature register the smallest
arrival of a Poisson process wins, whose rate is the shingle's weight.  Long words
weigh more than the short ones of stock phrases.  A shingle has one weight in all
texts, however often they repeat it, so two texts agree in a register with the
probability of their weighted Jaccard similarity.  Texts that agree in all
registers of a band meet in a bucket.  There the share of shingles that they have
in common is counted in full, and texts at or above the threshold are linked; a
class is a connected component.

A bucket of any size is worked on in blocks, so a large group of copies neither
gathers in one task nor is written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.staging import staged
from starloom.llm.texts import TextSlice, mix, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Weight of a shingle whose words have 8 bytes or more on average; those of 3 or fewer weigh 1.
HEAVIEST = 1.25
#: 24 bands of 5 registers: a pair at 0.8 shares no band once in 14,000 times, and
#: once in 1,200 where all that differs is of the heaviest and all else of the lightest.
BANDS, BAND_SIZE = 24, 5
#: Texts of a bucket that one block holds.
BLOCK = 512
#: Arrivals that are drawn at once, about.
_DRAWS = 1 << 18
#: Rows that one verification group holds, about.
GROUP_ROWS = 2000


def shingles(part: TextSlice, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document: document, hash and weight, sorted.

    A document of fewer than ``k`` words, but at least one, is one shingle.
    """
    at, found = part.windows(k)
    length = np.full(len(at), k)
    sizes = np.diff(part.first)
    short = np.flatnonzero((sizes > 0) & (sizes < k))
    for n in np.unique(sizes[short]):
        starts, whole = part.windows(int(n))
        pick = np.searchsorted(starts, part.first[short[sizes[short] == n]])
        at, found = np.concatenate([at, starts[pick]]), np.concatenate([found, whole[pick]])
        length = np.concatenate([length, np.full(len(pick), n)])
    letters = np.concatenate([[0], np.cumsum(part.ends - part.starts)])
    weight = 1 + (HEAVIEST - 1) * np.clip(((letters[at + length] - letters[at]) / length - 3) / 5, 0, 1)
    doc = part.doc[at]
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    return doc[new], found[new], weight[order][new]


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int, m: int) -> np.ndarray:
    """ProbMinHash: the element that arrives first in each of ``m`` registers.

    Every element sends arrivals at its weight's rate to random registers.  It
    stops as soon as its next arrival is later than all registers of its
    document, so the work is near the number of elements plus ``m log m``.
    """
    time = np.full(n_docs * m, np.inf)
    winner = np.zeros(n_docs * m, dtype=np.uint64)
    # Mixed first, so that names in a regular order do not share their draws.
    origin, clock, drawn, more = mix(element), np.zeros(len(element)), 0, 1
    live = np.arange(len(element))
    while len(live):
        # Elements of short texts have many arrivals to go, so later turns draw several at once.
        turns = np.arange(drawn + 1, drawn + more + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draws = mix(origin[live, None] + turns)
        gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weight[live, None]
        gaps[:, 0] += clock[live]
        arrivals = np.cumsum(gaps, axis=1)
        clock[live] = arrivals[:, -1]
        register = doc[live, None] * m + (mix(draws) % np.uint64(m)).astype(np.int64)
        np.minimum.at(time, register, arrivals)
        first = arrivals == time[register]
        winner[register[first]] = np.broadcast_to(element[live, None], register.shape)[first]
        latest = time.reshape(n_docs, m).max(axis=1)
        live = live[clock[live] < latest[doc[live]]]
        drawn += more
        more = max(1, min(drawn, _DRAWS // max(1, len(live))))
    return winner.reshape(n_docs, m)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, part in text_slices(batch.column(1)):
            doc, element, weight = shingles(part)
            found = signatures(doc, element, weight, j - i, BANDS * BAND_SIZE)
            keys = np.zeros((j - i, BANDS), dtype=np.uint64)
            for r in range(BAND_SIZE):
                keys = mix(keys + found[:, r * BANDS : (r + 1) * BANDS])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))[np.diff(part.first) > 0]
            texts = batch.column(0).slice(i, j - i).filter(pa.array(np.diff(part.first) > 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(texts.to_numpy(), BANDS)), pa.array(keys.ravel().view(np.int64))], names=["text_key", "bucket"]
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, part in text_slices(batch.column(1)):
            doc, element, _ = shingles(part)
            cuts = np.searchsorted(doc, np.arange(j - i + 1))
            sets = [element[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(sets, pa.binary())], names=["text_key", "shingles"])


def _link_block(keys: np.ndarray, roots: np.ndarray, probes: np.ndarray, sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links that join all texts of a block which are similar enough, one for each merge.

    ``roots`` tells which texts are known to be in one class.
    """
    _, group = np.unique(roots, return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    links = []
    for i in np.flatnonzero(probes):
        if (group == group[i]).all():
            if (group == group[0]).all():
                break
            continue
        has = np.zeros(ids.max() + 1, dtype=bool)
        has[ids[ends[i] - sizes[i] : ends[i]]] = True
        shared = np.bincount(owner, weights=has[ids], minlength=len(sets))
        near = (shared >= least * (sizes + sizes[i] - shared)) & (group != group[i])
        for j in np.flatnonzero(near):
            if group[j] != group[i]:
                links.append((int(keys[i]), int(keys[j])))
                group[group == group[j]] = group[i]
    return links


def _links(rows: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Verified links within each (bucket, block) of ``rows(bucket, block, text_key, root, probe)``."""
    groups = max(1, rows.count() // GROUP_ROWS)

    def verify(table: pa.Table) -> pa.Table:
        blocks = table.column("block_key").to_numpy()
        order = np.argsort(blocks, kind="stable")
        cuts = np.flatnonzero(np.diff(blocks[order])) + 1
        keys, roots, probes = (table.column(c).to_numpy() for c in ("text_key", "root", "probe"))
        raw = table.column("shingles")
        links = []
        for at in np.split(order, cuts):
            at = at[np.unique(keys[at], return_index=True)[1]]
            if len(at) > 1:
                members = [np.frombuffer(raw[int(k)].as_py(), dtype=np.uint64) for k in at]
                links += _link_block(keys[at], roots[at], probes[at], members, least)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    block_key = F.xxhash64("bucket", "block")
    return (
        rows.join(sets, "text_key")
        .select("text_key", "root", "probe", "shingles", block_key.alias("block_key"))
        .groupBy(F.pmod("block_key", F.lit(groups)).alias("part"))
        .applyInArrow(verify, "a long, b long")
    )


def near_duplicate_classes(docs: DataFrame, doc_id: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``class_id``, ``class_size`` and ``kept``.

    The class is named by its smallest ``doc_id``, whose row is the one to keep.  Texts that are equal byte by
    byte are one text throughout, so copies of any number cost one comparison.
    Texts without a word (null and empty ones too) are alike only when equal;
    null counts as empty.  An empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    members = staged(rows.select("text_key", "text").mapInArrow(_bands, "text_key long, bucket long").distinct(), "bands")

    # Buckets with the same members are one; most texts are alone in all of theirs.
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("text_key").alias("low"), F.max("text_key").alias("high"), F.bit_xor(F.xxhash64("text_key")).alias("all"))
        .where("size > 1")
        .groupBy("size", "low", "high", "all")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size", "low")
    )
    shared = staged(members.join(buckets, "bucket"), "buckets")
    # These grow with the corpus, so texts are dealt out by key at every size.
    wanted = shared.select("text_key").distinct().hint("merge")
    sets = rows.join(wanted, "text_key", "left_semi").select("text_key", "text")
    sets = staged(sets.mapInArrow(_shingle_sets, "text_key long, shingles binary").dropDuplicates(["text_key"]), "shingles")

    # First within blocks; the bucket's first text is in each of them.
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.array(F.pmod(F.xxhash64("text_key", "bucket"), blocks))
    everywhere = F.sequence(F.lit(0).cast("long"), blocks - 1)
    spread = shared.withColumn("block", F.explode(F.when(F.col("text_key") == F.col("low"), everywhere).otherwise(own)))
    links = staged(_links(spread.select("bucket", "block", "text_key", F.col("text_key").alias("root"), F.lit(True).alias("probe")), sets, similarity), "links")
    large = shared.where(F.col("size") > BLOCK)
    if not large.isEmpty():
        links = links.union(_links(_across_blocks(large, connected_components(links)), sets, similarity))
    roots = connected_components(links)

    # The smallest id stands for its text and its class; rows without one come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("first")
    texts = rows.groupBy("text_key").agg(first, F.count("*").alias("copies"))
    texts = texts.join(roots, texts.text_key == roots.node, "left").select("text_key", "first", "copies", F.coalesce("root", "text_key").alias("root"))
    texts = staged(texts, "texts")
    head = F.min(F.struct("first.no_id", "first.doc_id", "text_key")).alias("head")
    classes = texts.groupBy("root").agg(head, F.sum("copies").alias("class_size"))
    named = texts.join(classes, "root").select("text_key", "head", "class_size")
    kept = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key"))
    found = rows.select("doc_id", "text_key").join(named, "text_key")
    return found.select("doc_id", "text_key", F.col("head.doc_id").alias("class_id"), "class_size", kept.alias("kept"))


def _across_blocks(large: DataFrame, roots: DataFrame) -> DataFrame:
    """What is left to compare in buckets of several blocks.

    Most of such a bucket is one class by now.  The texts outside its largest
    class are compared with all of the bucket, block by block.
    """
    known = large.join(roots, large.text_key == roots.node, "left").select("bucket", "text_key", "size", F.coalesce("root", "text_key").alias("root"))
    known = staged(known, "known")
    sizes = known.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("main"))
    rows = known.join(main, "bucket").where("size > main.n").withColumn("probe", F.col("root") != F.col("main.root"))
    all_blocks = F.ceil(F.col("size") / BLOCK)
    probe_blocks = F.ceil((F.col("size") - F.col("main.n")) / BLOCK)
    place, zero = F.xxhash64("text_key", "bucket"), F.lit(0).cast("long")
    whole = rows.select("bucket", "text_key", "root", F.lit(False).alias("probe"), F.pmod(place, all_blocks).alias("i"), F.explode(F.sequence(zero, probe_blocks - 1)).alias("j"))
    probes = rows.where("probe").select("bucket", "text_key", "root", "probe", F.explode(F.sequence(zero, all_blocks - 1)).alias("i"), F.pmod(place, probe_blocks).alias("j"))
    met = probes.union(whole.select("bucket", "text_key", "root", "probe", "i", "j"))
    # A probe is also a member; as one row, it stays a probe.
    met = met.groupBy("bucket", "text_key", "root", "i", "j").agg(F.max("probe").alias("probe"))
    return met.select("bucket", F.xxhash64("i", "j").alias("block"), "text_key", "root", "probe")
