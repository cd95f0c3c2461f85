"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, root): it works on all documents that
the one before it kept, and returns those that go on, with the columns of the
documents table.  The last one returns pieces of packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import exact_duplicates as exact
from starloom.llm import language, mixing, near_duplicates, packing
from starloom.llm.staging import staged


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _carries_columns(stage: Stage) -> Stage:
    """Let ``stage`` return all columns of its documents as they came.

    Those that it does not know are out of its sight meanwhile, so they may have
    any name, also one that an operator uses.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        known = ("doc_id", "text", "lang", "source")
        apart = docs.toDF(*[c if c in known else f"__own{i}" for i, c in enumerate(docs.columns)])
        return stage(spark, apart, root).toDF(*docs.columns)

    return run


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def _same(a: DataFrame, b: DataFrame, *names: str) -> list[Column]:
    return [a[n].eqNullSafe(b[n]) for n in names]


def _once(docs: DataFrame, stay: DataFrame) -> DataFrame:
    """The documents that ``stay`` names by ``doc_id`` and ``text_key``, one row for each name.

    The other columns of ``stay`` are added.
    """
    rows = docs.withColumn("text_key", _text_key())
    repeated = staged(rows.groupBy("doc_id", "text_key").count().where("count > 1"), "repeated-rows")
    named = stay.withColumnsRenamed({"doc_id": "__id", "text_key": "__key"})
    found = rows.join(named, rows.doc_id.eqNullSafe(named["__id"]) & (rows.text_key == named["__key"]))
    if repeated.isEmpty():
        return found
    again = _same(found, repeated, "doc_id", "text_key")
    once = found.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return found.join(repeated, again, "left_anti").union(once)


@_carries_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text or without a letter; name the language of the others.

    The model learns from the documents that state their language.  Where one
    states none, the prediction takes its place.
    """
    model = language.fit_language_model(docs, "text", "lang")
    kinds = docs.schema["lang"].dataType
    found = language.identify_language(docs.withColumn("__lang", F.col("lang")), "text", model)
    # A corpus that states no language at all cannot be judged, and stays.
    judged = found.where(F.col("lang_pred") != language.UNDETERMINED) if model.languages else found
    return judged.withColumn("lang", F.coalesce("__lang", "lang_pred").cast(kinds)).select(docs.columns)


@_carries_columns
def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of texts that are equal but for white space, keep the longest original."""
    digests = staged(exact.text_digests(docs.withColumn("text_key", _text_key()), "doc_id", "text", "text_key"), "digests")
    verdicts = exact.exact_duplicates(exact.arrival_batches(digests)).where("kept")
    # Originals of one length may differ in their white space; one of them is enough.
    stay = verdicts.join(digests, _same(verdicts, digests, "doc_id", "text_sha256", "n_chars"))
    stay = stay.groupBy(verdicts.doc_id, verdicts.text_sha256).agg(F.min("text_key").alias("text_key"))
    return _once(docs, stay.select("doc_id", "text_key")).select(docs.columns)


@_carries_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each class of near-duplicates, keep the document with the smallest id."""
    classes = near_duplicates.near_duplicate_classes(docs, "doc_id", "text").where("kept")
    return _once(docs, classes.select("doc_id", "text_key").distinct()).select(docs.columns)


@_carries_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out whole documents, so that sources come near their weights.

    A document in which its source's target ends is rounded to whole copies.
    """
    rows = docs.select("doc_id", _text_key(), "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(rows, ["doc_id", "text_key"], "source", "size").where("taken > 0")
    copies = mixed.groupBy("doc_id", "text_key").agg(F.round(F.sum(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    taken = _once(docs, copies.where("copies > 0"))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut all documents into pieces of training sequences of 4096 tokens."""
    return packing.pack_texts(docs, "doc_id", "text", packing.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``.

    What each stage returns is written to the shared work folder, so a lost
    executor never sends the work back to an earlier stage.
    """
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
