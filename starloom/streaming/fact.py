"""The fact table kept current while all six inputs arrive as streams.

Each micro-batch first adds its rows to the stored inputs and then joins them
with what is stored.  A combination belongs to the last of its inputs, in join
order, that brings a new row: there new rows meet all rows, new ones included, of
the inputs before it and the earlier rows of those after it.  So a combination is
found exactly once, in the batch that brings its last row, however late that row
comes, and a batch costs what it adds.  All of this is one join: the input that a
combination belongs to is part of the key.

There is no join state to keep in executors: the stored inputs are plain Parquet,
cut to the columns of the fact.  Inputs and output of a batch have a folder
each, named by the batch.  A batch that runs again after a stop overwrites both,
so no combination is emitted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import null_safe_equal
from starloom.plans.fact import ROWS_PER_TASK, split_join, with_place, with_trials
from starloom.plans.hospital import FACT_COLUMNS, FACT_JOIN_ORDER, FACT_SOURCES, PATIENT_KEY, TRIAL_KEY
from starloom.session import load_if_present

BATCH_COLUMN = "batch_id"
TABLE_COLUMN = "source_table"
#: Patients of one batch that are sent to every task; more are joined by a shuffle.
BROADCAST_PATIENTS = 500_000

_PATIENT = "__sl_patient"
_NEWS = "__sl_news"


def _tagged(streams: Mapping[str, DataFrame]) -> DataFrame:
    """All streams as one, each row with its table's name; columns of other tables are NULL."""
    parts = [streams[t].select(F.lit(t).alias(TABLE_COLUMN), *columns) for t, columns in FACT_SOURCES.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _rows_of(stored: DataFrame, table: str) -> DataFrame:
    others = {c for columns in FACT_SOURCES.values() for c in columns} - set(FACT_SOURCES[table])
    return stored.where(F.col(TABLE_COLUMN) == table).drop(TABLE_COLUMN, *others)


def _inputs_with_news(stored: DataFrame, batch_id: int) -> list[int]:
    """The inputs, by place in join order, to which a combination of this batch can belong."""
    # This reads no column of the data.
    has = {(r[0], r[1]) for r in stored.select(TABLE_COLUMN, F.col(BATCH_COLUMN) == batch_id).distinct().collect()}
    if {t for t, _ in has} < set(FACT_SOURCES):
        return []
    new = {t for t in FACT_JOIN_ORDER if (t, True) in has}
    if ("clinical_trials", True) in has:
        new.add("trial_participants")
    return [i for i, t in enumerate(FACT_JOIN_ORDER) if t in new and all((after, False) in has for after in FACT_JOIN_ORDER[i + 1 :])]


def _affected_patients(stored: DataFrame, batch_id: int, null_safe: bool) -> DataFrame:
    """Patients with new rows, and a bit for each input, in join order, that has some.

    An enrolment counts as new as well if its trial is.
    """
    new, registry = F.col(BATCH_COLUMN) == batch_id, F.col(TABLE_COLUMN) == "clinical_trials"
    bits = {t: F.lit(1 << i) for i, t in enumerate(FACT_JOIN_ORDER)}
    own = reduce(lambda found, t: found.when(F.col(TABLE_COLUMN) == t, bits[t]), FACT_JOIN_ORDER, F.when(F.lit(False), 0))
    own = stored.where(new & ~registry).select(PATIENT_KEY, own.alias(_NEWS))
    trials = stored.where(new & registry).select(F.col(TRIAL_KEY).alias("__sl_trial"))
    enrolled = stored.where(F.col(TABLE_COLUMN) == "trial_participants")
    enrolled = enrolled.join(trials, null_safe_equal(F.col(TRIAL_KEY), F.col("__sl_trial"), null_safe), "left_semi")
    both = own.union(enrolled.select(PATIENT_KEY, bits["trial_participants"]))
    return both.groupBy(F.col(PATIENT_KEY).alias(_PATIENT)).agg(F.bit_or(_NEWS).alias(_NEWS))


def _keyed(part: DataFrame, place: int, belongs_to: Sequence[int], new: Column, null_safe: bool) -> DataFrame:
    """Rows of the input at ``place``, once for each input that their combinations can belong to.

    That input's number goes in front of the patient's id.
    """
    fits = {i: new if i == place else F.lit(True) if i > place else ~new for i in belongs_to}
    numbers = [F.when((F.col(_NEWS).bitwiseAND(1 << i) != 0) & fits[i], F.lit(str(i))) for i in belongs_to]
    copies = part.withColumn("__sl_number", F.explode(F.array_compact(F.array(*numbers))))
    key = F.concat("__sl_number", F.lit("="), PATIENT_KEY)
    if null_safe:
        key = F.coalesce(key, F.col("__sl_number"))
    return copies.withColumn(PATIENT_KEY, key).drop("__sl_number", _NEWS, BATCH_COLUMN)


def new_combinations(
    inputs: Mapping[str, DataFrame],
    batch_id: int,
    belongs_to: Sequence[int],
    null_safe: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fact rows that hold a row of this batch and none of a later one.

    ``inputs`` have the rows of each table up to this batch, with their batch and,
    but for the registry, what :func:`_affected_patients` tells of their patient.
    """
    registry = inputs["clinical_trials"].withColumnRenamed(BATCH_COLUMN, "__sl_trial_batch")
    enrolments = with_trials(inputs["trial_participants"], registry, null_safe)
    latest = F.greatest(BATCH_COLUMN, "__sl_trial_batch")
    parts = dict(inputs) | {"trial_participants": enrolments.withColumn(BATCH_COLUMN, latest).drop("__sl_trial_batch", TRIAL_KEY)}
    new = F.col(BATCH_COLUMN) == batch_id
    joined = split_join([_keyed(parts[t], i, belongs_to, new, null_safe) for i, t in enumerate(FACT_JOIN_ORDER)], null_safe, rows_per_task)
    patient = F.when(F.contains(PATIENT_KEY, F.lit("=")), F.regexp_replace(PATIENT_KEY, "^[0-9]+=", ""))
    return joined.withColumn(PATIENT_KEY, patient).select(*FACT_COLUMNS)


def stream_fact(
    streams: Mapping[str, DataFrame],
    target_dir: str,
    inputs_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    null_safe: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> StreamingQuery:
    """Start the streaming fact over the six input streams, writing Parquet to ``target_dir``.

    ``inputs_dir`` keeps the rows that have arrived.  It belongs to this query,
    like its checkpoint.  Read the result with :func:`read_streamed_fact`.
    """
    spark = next(iter(streams.values())).sparkSession
    rows = _tagged(streams)
    schema = with_place(rows).schema.add(BATCH_COLUMN, T.LongType())

    def add(batch: DataFrame, batch_id: int) -> None:
        folder = f"{BATCH_COLUMN}={batch_id}"
        with_place(batch).write.mode("overwrite").partitionBy(TABLE_COLUMN).parquet(f"{inputs_dir}/{folder}")
        stored = load_if_present(spark.read.schema(schema).format("parquet"), inputs_dir)
        if stored is None:
            return
        stored = stored.where(F.col(BATCH_COLUMN) <= batch_id)
        belongs_to = _inputs_with_news(stored, batch_id)
        if not belongs_to:
            return
        patients = _affected_patients(stored, batch_id, null_safe).persist(StorageLevel.DISK_ONLY)
        few = F.broadcast(patients) if patients.count() <= BROADCAST_PATIENTS else patients
        inputs = {t: _rows_of(stored, t) for t in FACT_SOURCES}
        for t in FACT_JOIN_ORDER:
            # The rows are counted before they are joined, but picked once.
            theirs = inputs[t].join(few, null_safe_equal(F.col(PATIENT_KEY), F.col(_PATIENT), null_safe)).drop(_PATIENT)
            inputs[t] = theirs.persist(StorageLevel.DISK_ONLY)
        new_combinations(inputs, batch_id, belongs_to, null_safe, rows_per_task).write.mode("overwrite").parquet(f"{target_dir}/{folder}")
        for t in FACT_JOIN_ORDER:
            inputs[t].unpersist()
        patients.unpersist()

    writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_streamed_fact(spark: SparkSession, target_dir: str) -> DataFrame:
    """The fact rows found so far; none if no combination is complete yet."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in FACT_COLUMNS])
    found = load_if_present(spark.read.schema(schema).format("parquet"), target_dir)
    return spark.createDataFrame([], schema) if found is None else found.select(*FACT_COLUMNS)
