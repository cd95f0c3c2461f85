"""Ready-made jobs: each applies one operator to whole tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import exact_duplicates as exact
from starloom.llm import (
    contamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    packing,
    periodic,
    quality,
    repeats,
    spelling,
    toxicity,
    web_archive,
)
from starloom.llm.staging import staged
from starloom.session import new_work_dir


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in training sequences of at most 4096 tokens."""
    pieces = packing.pack_texts(read_table(spark, root, "documents"), "doc_id", "text", packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its class of near-duplicates and that class's size."""
    found = near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"), "doc_id", "text")
    return found.select("doc_id", "class_id", "class_size", "kept")


def archived_pages(spark: SparkSession, root: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write all pages into web archives in the shared work folder and read them back."""
    pages = read_table(spark, root, "pages")
    records = web_archive.captures(pages, "page_id", "url", "html")
    index = web_archive.write_archives(records, new_work_dir(spark, "archives"), date)
    found = web_archive.read_archives(index)
    kind = pages.schema["page_id"].dataType
    number = [F.when(F.col(c) != "", F.col(c)).cast(kind).alias(name) for c, name in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    return found.select(number[0], "payload_bytes", "payload_digest", "record_type", number[1])


def license_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and score of each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return licenses.license_notices(docs, "text", keep=["doc_id"])


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity grade of each document, learnt from the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id")).limit(toxicity.SAMPLE_DOCUMENTS)
    # The sample's size is bounded, whatever the number of labels.
    model = toxicity.fit_toxicity(docs.join(F.broadcast(chosen), "doc_id"), "text", "toxic")
    return toxicity.toxicity(docs, "text", model, keep=["doc_id"])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from learning."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.fit_language_model(docs.where(~F.col("held_out")), "text", "lang")
    return language.identify_language(docs, "text", model, keep=["doc_id", "held_out"])


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    docs = read_table(spark, root, "documents")
    found = mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), ["doc_id"], "source", "size")
    return found.select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the one that stays of all equal texts; arrives in two batches."""
    digests = staged(exact.text_digests(read_table(spark, root, "documents"), "doc_id", "text"), "digests")
    return exact.exact_duplicates(exact.arrival_batches(digests))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document when word sequences that occur twice are removed."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, "text").select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document, and a digest of what is left of its text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = quality.quality_verdicts(docs, "text", keep=["doc_id"])
    return found.withColumn("cleaned_sha256", F.sha2("cleaned_text", 256)).drop("cleaned_text")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, how much of them does, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, "text", read_table(spark, root, "benchmark"), "item_id", "text", keep=["doc_id"])
    items = F.sha2(F.concat_ws(",", "hit_items"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Periodic runs of ``docs(doc_id, text)``: their number, the one with the most periods, digests of all and of the text without repeats."""
    found = periodic.periodic_runs(docs, "text", keep=["doc_id"]).withColumn("best", periodic.most_repeated("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("best")[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Words of the documents with the frequent words that they are variants of."""
    return spelling.spelling_variants(spelling.letter_runs(read_table(spark, root, "documents").select("text"), "text"))
