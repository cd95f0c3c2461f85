"""What lies behind the fact, counted without building it.

The fact pairs all rows of a patient, so every count over it is a product of the
patient's row counts.  These reports shuffle one row per patient and label, and
their size does not depend on the fact's.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import inner_join
from starloom.plans.fact import fact_parts
from starloom.plans.hospital import PATIENT_CHAIN, PATIENT_KEY, TRIAL_KEY

_TRIALS = "clinical_trials"
_ENROLMENTS = "trial_participants"


def trial_cohorts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Patients, records and fact rows by trial name and diagnosis, with subtotals.

    One row per combination in the fact (``level`` ``trial_diagnosis``), per trial
    name, per diagnosis, and one for the whole fact (``all``), which an empty fact
    has too.  Columns that a level does not use are ``NULL``; so are labels that
    are ``NULL`` in the fact.  ``n_patients`` and ``n_records`` count different
    ids, ``n_fact_rows`` all rows.
    """
    parts = fact_parts(tables)
    per_patient = {t: parts[t].groupBy(PATIENT_KEY).agg(F.count("*").alias(f"n_{t}")) for t in PATIENT_CHAIN}
    in_fact = reduce(lambda a, b: inner_join(a, b, PATIENT_KEY), per_patient.values())
    others = reduce(mul, [F.col(f"n_{t}") for t in PATIENT_CHAIN[1:-1]])
    patients = in_fact.select(PATIENT_KEY, F.col("n_medical_records").alias("records"), F.col(f"n_{_ENROLMENTS}").alias("enrolments"), others.alias("others"))

    # A record id nearly always stands for one patient and diagnosis.  Such ids are
    # counted beforehand; the few others are followed one by one.
    uses = parts["medical_records"].groupBy("record_id", PATIENT_KEY, "diagnosis").agg(F.count("*").alias("n"))
    shared = uses.where("record_id is not null").groupBy("record_id").agg(F.count("*").alias("uses")).where("uses > 1").select("record_id")
    own = uses.join(shared.select("record_id", F.lit(True).alias("shared")), "record_id", "left")
    single = F.count_if(F.col("shared").isNull() & F.col("record_id").isNotNull()).alias("ids")
    diagnoses = own.groupBy(PATIENT_KEY, "diagnosis").agg(F.sum("n").alias("n_d"), single)
    ids = diagnoses.groupBy(PATIENT_KEY).agg(F.sum("ids").alias("ids"))
    trials = parts[_ENROLMENTS].groupBy(PATIENT_KEY, "trial_name").agg(F.count("*").alias("n_t"))
    wandering = uses.join(shared, "record_id", "left_semi").select("record_id", PATIENT_KEY, "diagnosis")

    def level(name: str, rows: DataFrame, labels: list[str], n_rows: Column, more: DataFrame) -> DataFrame:
        sums = rows.groupBy(*labels).agg(
            F.count(PATIENT_KEY).alias("n_patients"), F.coalesce(F.sum("ids"), F.lit(0)).alias("n_records"), F.coalesce(F.sum(n_rows), F.lit(0)).alias("n_fact_rows")
        )
        ids = more.groupBy(*labels).agg(F.lit(0).cast("long").alias("n_patients"), F.count_distinct("record_id").alias("n_records"), F.lit(0).cast("long").alias("n_fact_rows"))
        label = [F.col(c) if c in labels else F.lit(None).cast("string").alias(c) for c in ("trial_name", "diagnosis")]
        counts = ("n_patients", "n_records", "n_fact_rows")
        both = sums.unionByName(ids).groupBy(*labels).agg(*[F.sum(c).alias(c) for c in counts])
        return both.select(F.lit(name).alias("level"), *label, *counts)

    n, others = F.col, F.col("others")
    by_diagnosis = inner_join(patients, diagnoses, PATIENT_KEY)
    by_trial = inner_join(patients, trials, PATIENT_KEY)
    roaming = inner_join(patients.select(PATIENT_KEY), wandering, PATIENT_KEY)
    roaming_trials = inner_join(roaming, trials, PATIENT_KEY)
    return (
        level("trial_diagnosis", inner_join(by_diagnosis, trials, PATIENT_KEY), ["trial_name", "diagnosis"], n("n_d") * n("n_t") * others, roaming_trials)
        .union(level("trial", inner_join(by_trial, ids, PATIENT_KEY), ["trial_name"], n("records") * n("n_t") * others, roaming_trials))
        .union(level("diagnosis", by_diagnosis, ["diagnosis"], n("n_d") * n("enrolments") * others, roaming))
        .union(level("all", inner_join(patients, ids, PATIENT_KEY), [], n("records") * n("enrolments") * others, roaming))
    )


def fact_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many rows of each input reach the fact, and which missing partners keep the others out.

    One row per table and set of partners that its rows lack: ``table_name``,
    ``missing`` (their names in order, joined by commas; ``''`` for rows in the
    fact) and ``n_rows``.  An enrolment is a partner only if its trial is
    registered; if not, it lacks the registry itself.
    """
    registry = tables[_TRIALS].select(F.col(TRIAL_KEY).alias("of")).distinct().withColumn("registered", F.lit(True))
    enrolments = tables[_ENROLMENTS].select(PATIENT_KEY, TRIAL_KEY)
    enrolments = enrolments.join(registry, F.col(TRIAL_KEY).eqNullSafe(F.col("of")), "left").select(PATIENT_KEY, TRIAL_KEY, F.col("registered").isNotNull().alias("registered"))

    # One row per patient: how many rows each table has, unregistered enrolments apart.
    lost = "unregistered"
    names = [*PATIENT_CHAIN, lost]
    rows = [tables[t].select(PATIENT_KEY, F.lit(t).alias("t")) for t in PATIENT_CHAIN[:-1]]
    rows.append(enrolments.select(PATIENT_KEY, F.when(F.col("registered"), _ENROLMENTS).otherwise(lost).alias("t")))
    counts = reduce(DataFrame.union, rows).groupBy(PATIENT_KEY).agg(*[F.count_if(F.col("t") == t).alias(t) for t in names])

    def group(kind: str) -> Column:
        table = _ENROLMENTS if kind == lost else kind
        lacking = [F.when(F.col(t) == 0, t) for t in PATIENT_CHAIN if t != table] + ([F.lit(_TRIALS)] if kind == lost else [])
        missing = F.array_join(F.array_sort(F.array_compact(F.array(*lacking))), ",")
        return F.struct(F.lit(table).alias("table_name"), missing.alias("missing"), F.col(kind).alias("n"))

    each = F.explode(F.array(*map(group, names)))
    of_patients = counts.select(each.alias("r")).where("r.n > 0").groupBy("r.table_name", "r.missing").agg(F.sum("r.n").alias("n_rows"))

    complete = counts.where(reduce(lambda a, b: a & b, [F.col(t) > 0 for t in PATIENT_CHAIN])).select(F.col(PATIENT_KEY).alias("whole"))
    reached = enrolments.join(complete, F.col(PATIENT_KEY).eqNullSafe(F.col("whole")), "left_semi").select(F.col(TRIAL_KEY).alias("of")).distinct().withColumn("reached", F.lit(True))
    trials = tables[_TRIALS].select(TRIAL_KEY).join(reached, F.col(TRIAL_KEY).eqNullSafe(F.col("of")), "left")
    of_trials = trials.groupBy(F.when(F.col("reached"), "").otherwise(_ENROLMENTS).alias("missing")).agg(F.count("*").alias("n_rows"))
    return of_patients.unionByName(of_trials.withColumn("table_name", F.lit(_TRIALS)))
