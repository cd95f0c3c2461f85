"""Clinical questions that the fact, which pairs everything a patient ever had, cannot answer.

Of rows sent again under the same id, the last to arrive counts.  Text is a date
only in one of the three layouts of the extracts; keys compare as exact text.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import clinical_date
from starloom.jobs.reports import date_sql
from starloom.operators.merge import latest_rows
from starloom.plans.hospital import ARRIVAL_ORDER, PATIENT_KEY
from starloom.sources.tables import read_raw_table


def _latest(spark: SparkSession, root: str, table: str, key: str, columns: list[str]) -> DataFrame:
    rows = read_raw_table(spark, root, table).select(key, *[c for c in columns if c != key], *ARRIVAL_ORDER)
    return latest_rows(rows, key, ARRIVAL_ORDER)


def stay_results(spark: SparkSession, root: str) -> DataFrame:
    """Each hospital stay with the images and lab results dated within it, both end days included."""
    stays = _latest(spark, root, "medical_records", "record_id", [PATIENT_KEY, "diagnosis", "admission_date", "discharge_date"])
    stays = stays.select("record_id", PATIENT_KEY, "diagnosis", clinical_date("admission_date").alias("begin"), clinical_date("discharge_date").alias("end")).where("begin <= end")

    def results(table: str, kind: str, name: str, date: str) -> DataFrame:
        rows = _latest(spark, root, table, "result_id", [PATIENT_KEY, name, date])
        return rows.select(PATIENT_KEY, F.lit(kind).alias("result_kind"), "result_id", F.col(name).alias("result_name"), clinical_date(date).alias("result_date"))

    found = results("imaging_results", "imaging", "imaging_type", "imaging_date").union(results("lab_results", "lab", "test_name", "test_date"))
    joined = stays.join(found.where("result_date is not null"), PATIENT_KEY).where("result_date between begin and end")
    return joined.select("record_id", PATIENT_KEY, "diagnosis", "result_kind", "result_id", "result_name", "result_date")


def enrollment_baseline_labs(spark: SparkSession, root: str) -> DataFrame:
    """For each trial enrolment, the patient's latest result of every lab test up to the enrolment date."""
    enrolments = _latest(spark, root, "trial_participants", "participant_id", ["trial_id", PATIENT_KEY, "enrollment_date"])
    enrolments = enrolments.select("participant_id", "trial_id", PATIENT_KEY, clinical_date("enrollment_date").alias("enrolled")).where("enrolled is not null")
    results = _latest(spark, root, "lab_results", "result_id", [PATIENT_KEY, "test_name", "test_date", "test_result"])
    results = results.withColumn("test_date", clinical_date("test_date")).where("test_date is not null")
    # Of one day's results of a test, only the last to arrive can be a baseline.
    of_day = F.max_by(F.struct("result_id", "test_result", *ARRIVAL_ORDER), F.struct(*ARRIVAL_ORDER))
    results = results.groupBy(PATIENT_KEY, "test_name", "test_date").agg(of_day.alias("r"))
    last = F.max_by(F.struct("test_date", "r"), "test_date").alias("last")
    found = enrolments.join(results, PATIENT_KEY).where("test_date <= enrolled").groupBy("participant_id", "trial_id", PATIENT_KEY, "enrolled", "test_name").agg(last)
    days = F.date_diff("enrolled", F.col("last.test_date")).alias("days_before")
    return found.select("participant_id", "trial_id", PATIENT_KEY, "test_name", "last.r.result_id", "last.test_date", "last.r.test_result", days)


def readmission_report(spark: SparkSession, root: str, within_days: int = 30) -> DataFrame:
    """Per diagnosis, the hospital episodes and those followed by another one of the patient within 30 days.

    Stays that share a day, directly or through others, are one episode, under the
    diagnosis of the stay that began it.
    """
    stays = _latest(spark, root, "medical_records", "record_id", [PATIENT_KEY, "diagnosis", "admission_date", "discharge_date"])
    begin, end = clinical_date("admission_date").alias("begin"), clinical_date("discharge_date").alias("end")
    stays = stays.select(PATIENT_KEY, "diagnosis", begin, end, *ARRIVAL_ORDER).where(F.col(PATIENT_KEY).isNotNull() & (F.col("begin") <= F.col("end")))
    in_order = Window.partitionBy(PATIENT_KEY).orderBy("begin", *ARRIVAL_ORDER)
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # An episode ends with the latest discharge before the next one begins.
    starts = stays.withColumn("before", before).where("before is null or begin > before")
    following = F.lead(F.struct("begin", "before")).over(in_order)
    episodes = starts.select("diagnosis", following.alias("next"))
    again = F.date_diff(F.col("next.begin"), F.col("next.before")) <= within_days
    return episodes.groupBy("diagnosis").agg(F.count("*").alias("n_episodes"), F.count_if(again).alias("n_readmitted"))


def research_release(spark: SparkSession, root: str, secret: str | None = None, least_patients: int = 5) -> DataFrame:
    """Medical records without names, ids or calendar dates, and without patients who would stand out.

    ``person`` is a keyed hash of the patient's id.  The same ``secret`` gives the
    same pseudonyms again; by default a new one is drawn, used and forgotten.
    Groups of birth decade and gender with fewer than ``least_patients`` patients are
    withheld.
    """
    secret = secret or secrets.token_hex(32)
    patients = _latest(spark, root, "patients", PATIENT_KEY, ["date_of_birth", "gender"])
    decade = (F.floor(F.year(clinical_date("date_of_birth")) / 10) * 10).cast("int").alias("birth_decade")
    records = _latest(spark, root, "medical_records", "record_id", [PATIENT_KEY, "diagnosis", "admission_date", "discharge_date"])
    begin, end = clinical_date("admission_date"), clinical_date("discharge_date")
    rows = records.select(PATIENT_KEY, "diagnosis", begin.alias("begin"), F.date_diff(end, begin).alias("stay_days"))
    rows = rows.join(patients.select(PATIENT_KEY, decade, "gender"), PATIENT_KEY)
    first = F.min("begin").over(Window.partitionBy(PATIENT_KEY))
    # Hashed inside and out, so that no longer id can be built on a known pseudonym.
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), PATIENT_KEY), 256)
    person = F.sha2(F.concat(F.lit(f"{secret}/"), inner), 256).alias("person")
    rows = rows.select(person, "birth_decade", "gender", "diagnosis", F.date_diff("begin", first).alias("admission_day"), "stay_days")
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"g{i}") for i, c in enumerate(("birth_decade", "gender"))] + [F.col("gender").isNull().alias("g2")]
    large = rows.select("person", *group).distinct().groupBy("g0", "g1", "g2").agg(F.count("*").alias("n")).where(F.col("n") >= least_patients)
    return rows.select("*", *group).join(large, ["g0", "g1", "g2"], "left_semi").drop("g0", "g1", "g2")


def _latest_sql(table: str, key: str) -> str:
    return f"(SELECT DISTINCT * FROM {table} QUALIFY rank() OVER (PARTITION BY {key} ORDER BY src_file DESC, src_row DESC) = 1)"


_RESULTS_SQL = f"""(
  SELECT patient_id, 'imaging' AS result_kind, result_id, imaging_type AS result_name, {date_sql('imaging_date')} AS result_date FROM {_latest_sql('imaging_results', 'result_id')}
  UNION ALL SELECT patient_id, 'lab', result_id, test_name, {date_sql('test_date')} FROM {_latest_sql('lab_results', 'result_id')})"""

STAY_RESULTS_SQL = f"""
SELECT s.record_id, s.patient_id, s.diagnosis, r.result_kind, r.result_id, r.result_name, r.result_date
FROM {_latest_sql('medical_records', 'record_id')} s JOIN {_RESULTS_SQL} r ON s.patient_id = r.patient_id
 AND r.result_date BETWEEN {date_sql('s.admission_date')} AND {date_sql('s.discharge_date')}
"""

ENROLLMENT_BASELINE_LABS_SQL = f"""
SELECT e.participant_id, e.trial_id, e.patient_id, l.test_name, l.result_id, {date_sql('l.test_date')} AS test_date, l.test_result,
       ({date_sql('e.enrollment_date')} - {date_sql('l.test_date')})::INT AS days_before
FROM {_latest_sql('trial_participants', 'participant_id')} e JOIN {_latest_sql('lab_results', 'result_id')} l
  ON e.patient_id = l.patient_id AND {date_sql('l.test_date')} <= {date_sql('e.enrollment_date')}
QUALIFY row_number() OVER (PARTITION BY e.participant_id, l.test_name ORDER BY {date_sql('l.test_date')} DESC, l.src_file DESC, l.src_row DESC) = 1
"""

# Episodes by their days: a day in hospital that follows no other one begins an episode.
READMISSION_REPORT_SQL = f"""
WITH stays AS (
  SELECT patient_id, diagnosis, {date_sql('admission_date')} AS a, {date_sql('discharge_date')} AS d, src_file, src_row
  FROM {_latest_sql('medical_records', 'record_id')} WHERE patient_id IS NOT NULL AND {date_sql('admission_date')} <= {date_sql('discharge_date')}
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY a, src_file, src_row) AS n FROM stays
), opening AS (
  SELECT * FROM firsts s WHERE NOT EXISTS (SELECT 1 FROM firsts o WHERE o.patient_id = s.patient_id AND o.n < s.n AND o.d >= s.a)
), spans AS (
  SELECT o.*, (SELECT min(n.a) FROM opening n WHERE n.patient_id = o.patient_id AND n.n > o.n) AS next FROM opening o
)
SELECT diagnosis, count(*), count(*) FILTER (
  next - (SELECT max(s.d) FROM firsts s WHERE s.patient_id = spans.patient_id AND s.a < next) <= 30)
FROM spans GROUP BY diagnosis
"""
