"""Reports over the raw tables under ``root``: histories, coverage, lateness and label clean-up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import clinical_date, extract_date
from starloom.jobs.fact import FACT_TABLE_SQL
from starloom.operators.history import versions
from starloom.operators.merge import merge_latest, read_merged
from starloom.plans.coverage import fact_coverage, trial_cohorts
from starloom.plans.dimensions import build_dimension
from starloom.plans.hospital import ARRIVAL_ORDER, DIMENSIONS, PATIENT_KEY, TABLE_COLUMNS, raw_schema
from starloom.session import new_work_dir
from starloom.sources.tables import read_raw_table, read_raw_tables

#: The date of each table's rows that tells when they should have arrived.
CLINICAL_DATES = {
    "medical_records": "admission_date",
    "imaging_results": "imaging_date",
    "lab_results": "test_date",
    "trial_participants": "enrollment_date",
}
#: Days after which a row counts as late.
LATE_DAYS = 28


def merge_resent_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One current row per lab result: extracts are merged half-year by half-year, the latest arrival stays.

    The table is stored under ``out``; merging the same extracts again changes nothing.
    """
    out = out or new_work_dir(spark, "current-lab-results")
    results = read_raw_table(spark, root, "lab_results")
    date = extract_date()
    half = F.concat_ws("-", F.year(date), F.when(F.month(date) <= 6, 1).otherwise(2))
    # A few dozen values a decade.
    for row in results.select(half.alias("half")).distinct().orderBy("half").collect():
        merge_latest(results.where(half.eqNullSafe(F.lit(row["half"]))), out, "result_id", ARRIVAL_ORDER)
    return read_merged(spark, out, raw_schema("lab_results"))


def patient_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each patient's details, with the extract dates between which it held."""
    patients = read_raw_table(spark, root, "patients")
    return versions(patients, PATIENT_KEY, TABLE_COLUMNS["patients"], ARRIVAL_ORDER, extract_date())


def trial_cohort_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Patients, records and fact rows by trial name and diagnosis, with subtotals, without building the fact."""
    return trial_cohorts(read_raw_tables(spark, root))


def fact_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each table reach the fact, and which missing partners keep the others out."""
    return fact_coverage(read_raw_tables(spark, root)).select("table_name", "missing", "n_rows")


def dimension_change_report(spark: SparkSession, root: str, old_until: str = "2024-07-01", new_from: str = "2023-07-01") -> DataFrame:
    """Members added, removed or renumbered between two builds of the seven dimensions.

    The earlier build has the rows extracted before ``old_until``, the later one
    those from ``new_from`` on.  Members without a change are not listed.
    """
    tables = read_raw_tables(spark, root)
    found = []
    for spec in DIMENSIONS:
        builds = []
        for side, rows in (("old", extract_date() < F.lit(old_until).cast("date")), ("new", extract_date() >= F.lit(new_from).cast("date"))):
            built = build_dimension(tables[spec.source].where(rows), spec)
            key = F.col(spec.key).cast("long") if spec.key else F.lit(None).cast("long")
            builds.append(built.select(F.array(*spec.members).alias("members"), F.lit(side).alias("side"), key.alias("key")))
        of = lambda side: F.max(F.when(F.col("side") == side, F.col("key"))).alias(f"{side}_key")
        has = lambda side: F.count_if(F.col("side") == side)
        change = F.when(has("old") == 0, "added").when(has("new") == 0, "removed").when(F.max("key") != F.min("key"), "renumbered")
        both = builds[0].union(builds[1]).groupBy("members").agg(change.alias("change"), of("old"), of("new"))
        found.append(both.where("change is not null").select(F.lit(spec.name).alias("dimension"), "members", "change", "old_key", "new_key"))
    return reduce(DataFrame.union, found)


def late_rows_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per table and extract file: all rows, those more than four weeks late, and those without a date.

    The late rows themselves are written under ``out``, one folder per table.
    """
    out = out or new_work_dir(spark, "late-rows")
    found = []
    for table, column in CLINICAL_DATES.items():
        rows = read_raw_table(spark, root, table)
        date = clinical_date(column)
        late = F.date_diff(extract_date(), date) > LATE_DAYS
        rows.where(late).write.mode("overwrite").parquet(f"{out}/{table}")
        counts = rows.groupBy("src_file").agg(F.count("*").alias("n_rows"), F.count_if(late).alias("n_late"), F.count_if(date.isNull()).alias("n_undated"))
        found.append(counts.select(F.lit(table).alias("table_name"), "src_file", "n_rows", "n_late", "n_undated"))
    return reduce(DataFrame.union, found)


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Members of the single-label dimensions that differ only by case or spaces around them."""
    found = []
    for spec in DIMENSIONS:
        if len(spec.members) > 1:
            continue
        label = spec.members[0]
        members = read_raw_table(spark, root, spec.source).where(F.col(label).isNotNull()).groupBy(F.col(label).alias("member")).agg(F.count("*").alias("n_rows"))
        cleaned = members.withColumn("clean_label", F.lower(F.trim("member")))
        variants = cleaned.withColumn("n", F.count("*").over(Window.partitionBy("clean_label"))).where("n > 1")
        found.append(variants.select(F.lit(spec.name).alias("dimension"), "clean_label", "member", "n_rows"))
    return reduce(DataFrame.union, found)


_FILE_DATE = "strptime(regexp_extract(src_file, '_([0-9]{8})', 1), '%Y%m%d')::DATE"
_MATCH = "IS NOT DISTINCT FROM"

MERGE_RESENT_RESULTS_SQL = """
SELECT DISTINCT result_id, patient_id, test_name, test_date, test_result, reference_range, src_file, src_row
FROM lab_results QUALIFY rank() OVER (PARTITION BY result_id ORDER BY src_file DESC, src_row DESC) = 1
"""

_PATIENT = ", ".join(TABLE_COLUMNS["patients"])
PATIENT_DIMENSION_HISTORY_SQL = f"""
WITH rows AS (
  SELECT *, row({_PATIENT}) AS details, lag(row({_PATIENT})) OVER w AS before, row_number() OVER w AS n
  FROM patients WINDOW w AS (PARTITION BY patient_id ORDER BY src_file, src_row)
)
SELECT {_PATIENT}, row_number() OVER w AS version, {_FILE_DATE} AS valid_from, lead({_FILE_DATE}) OVER w AS valid_to
FROM rows WHERE n = 1 OR details IS DISTINCT FROM before
WINDOW w AS (PARTITION BY patient_id ORDER BY src_file, src_row)
"""


_COHORT_COUNTS = "count(DISTINCT patient_id), count(DISTINCT record_id), count(*) FROM fact"
TRIAL_COHORT_ROLLUP_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL})
SELECT 'trial_diagnosis' AS level, trial_name, diagnosis, {_COHORT_COUNTS} GROUP BY trial_name, diagnosis
UNION ALL SELECT 'trial', trial_name, NULL, {_COHORT_COUNTS} GROUP BY trial_name
UNION ALL SELECT 'diagnosis', NULL, diagnosis, {_COHORT_COUNTS} GROUP BY diagnosis
UNION ALL SELECT 'all', NULL, NULL, {_COHORT_COUNTS}
"""


def _coverage_sql() -> str:
    partners = {
        "medical_records": "SELECT 1 FROM medical_records x WHERE x.patient_id {m} r.patient_id",
        "patients": "SELECT 1 FROM patients x WHERE x.patient_id {m} r.patient_id",
        "imaging_results": "SELECT 1 FROM imaging_results x WHERE x.patient_id {m} r.patient_id",
        "lab_results": "SELECT 1 FROM lab_results x WHERE x.patient_id {m} r.patient_id",
        "trial_participants": "SELECT 1 FROM trial_participants x JOIN clinical_trials c ON x.trial_id {m} c.trial_id WHERE x.patient_id {m} r.patient_id",
    }
    lacks = {t: f"CASE WHEN NOT EXISTS ({sql.format(m=_MATCH)}) THEN '{t}' END" for t, sql in partners.items()}
    lacks["clinical_trials"] = f"CASE WHEN NOT EXISTS (SELECT 1 FROM clinical_trials c WHERE c.trial_id {_MATCH} r.trial_id) THEN 'clinical_trials' END"
    masks = []
    for table in partners:
        others = sorted([t for t in partners if t != table] + (["clinical_trials"] if table == "trial_participants" else []))
        masks.append(f"SELECT '{table}' AS table_name, concat_ws(',', {', '.join(lacks[t] for t in others)}) AS missing FROM {table} r")
    whole = " AND ".join(f"EXISTS ({partners[t].format(m=_MATCH)})" for t in partners if t != "trial_participants")
    masks.append(
        f"SELECT 'clinical_trials', CASE WHEN EXISTS (SELECT 1 FROM trial_participants r WHERE r.trial_id {_MATCH} t.trial_id AND {whole}) "
        "THEN '' ELSE 'trial_participants' END FROM clinical_trials t"
    )
    return f"SELECT table_name, missing, count(*) FROM ({' UNION ALL '.join(masks)}) GROUP BY ALL"


FACT_COVERAGE_REPORT_SQL = _coverage_sql()


def _build_sql(spec, rows: str) -> str:
    key = "row_number() OVER (ORDER BY min((src_file, src_row)))" if spec.key else "NULL::BIGINT"
    members = f"SELECT [{', '.join(spec.members)}] AS members, src_file, src_row FROM {spec.source} WHERE {_FILE_DATE} {rows}"
    return f"(SELECT members, {key} AS k FROM ({members}) GROUP BY members)"


DIMENSION_CHANGE_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{spec.name}' AS dimension, coalesce(o.members, n.members),
       CASE WHEN o.members IS NULL THEN 'added' WHEN n.members IS NULL THEN 'removed' ELSE 'renumbered' END, o.k, n.k
FROM {_build_sql(spec, "< DATE '2024-07-01'")} o FULL JOIN {_build_sql(spec, ">= DATE '2023-07-01'")} n ON o.members {_MATCH} n.members
WHERE o.members IS NULL OR n.members IS NULL OR o.k IS DISTINCT FROM n.k"""
    for spec in DIMENSIONS
)

_LAYOUTS = {"[0-9]{4}-[0-9]{2}-[0-9]{2}": "%Y-%m-%d", "[0-9]{4}/[0-9]{2}/[0-9]{2}": "%Y/%m/%d", "[0-9]{2}/[0-9]{2}/[0-9]{4}": "%m/%d/%Y"}


def date_sql(column: str) -> str:
    """Text in one of the three date layouts as a date, anything else as NULL."""
    whens = " ".join(f"WHEN regexp_full_match({column}, '{pattern}') THEN try_strptime({column}, '{layout}')::DATE" for pattern, layout in _LAYOUTS.items())
    return f"CASE {whens} END"


LATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, src_file, count(*), count(*) FILTER ({_FILE_DATE} - {date_sql(column)} > 28), count(*) FILTER ({date_sql(column)} IS NULL) "
    f"FROM {table} GROUP BY src_file"
    for table, column in CLINICAL_DATES.items()
)

LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{spec.name}' AS dimension, lower(trim({spec.members[0]}, ' ')) AS clean_label, {spec.members[0]} AS member, count(*) FROM {spec.source} "
    f"WHERE {spec.members[0]} IS NOT NULL GROUP BY {spec.members[0]} QUALIFY count(*) OVER (PARTITION BY lower(trim({spec.members[0]}, ' '))) > 1)"
    for spec in DIMENSIONS
    if len(spec.members) == 1
)
