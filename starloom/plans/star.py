"""The whole star job: six extract folders in, eight tables published out.

Input layout: ``<input_root>/<table>/`` holds the extract files of each raw
table (any depth).  Output: ``<output_root>/<format>/<table>/`` for the seven
dimensions and the fact, each registered as ``<database>.<table>_<format>``.

Arrival order for CSV input is (extract file name, position in the file): a
file is read from start to end by one task, so positions increase along it.
A full rebuild overwrites the previous output and renumbers the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.dimensions import build_dimension, build_dimensions
from starloom.plans.fact import ROWS_PER_TASK, salted_fact
from starloom.plans.hospital import DIMENSION_BY_NAME, DIMENSIONS, TABLE_COLUMNS, TABLES
from starloom.sinks.files import FORMATS
from starloom.sinks.publish import Published, publish, row_counts
from starloom.sources.csv import FILE_COLUMN, POSITION_COLUMN, ExtractLoad, read_extracts
from starloom.sources.versions import load_newest_versions, read_newest_versions
from starloom.streaming.ingest import ingest_tables

CSV_ARRIVAL_ORDER = (FILE_COLUMN, POSITION_COLUMN)
PATIENT_DIMENSION = DIMENSION_BY_NAME["patient_dimension"]


def load_extracts(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: str,
    recursive: bool = True,
    reject_unknown: bool = False,
    quarantine: bool = False,
    with_position: bool = False,
) -> ExtractLoad:
    """Load one hospital table's extract files, columns mapped by header name.

    Rows carry ``src_file``; with ``with_position`` also ``src_pos``, which
    increases along each file, so (src_file, src_pos) is arrival order.
    """
    return read_extracts(
        spark,
        paths,
        TABLE_COLUMNS[table],
        recursive=recursive,
        reject_unknown=reject_unknown,
        quarantine=quarantine,
        position_column=POSITION_COLUMN if with_position else None,
    )


def load_raw_from_extracts(spark: SparkSession, input_root: str) -> dict[str, DataFrame]:
    """All six raw tables from ``<input_root>/<table>/``, with arrival columns."""
    root = input_root.rstrip("/")
    return {
        t: load_extracts(spark, f"{root}/{t}", t, with_position=True).all_files() for t in TABLES
    }


def stage_raw_tables(
    spark: SparkSession, input_root: str, raw_root: str, parallelism: int = 6, audit_root: str | None = None
) -> dict[str, DataFrame]:
    """Load each table's extract files once and store them as Parquet raw tables.

    Every dimension and the fact read their sources again; from Parquet they
    read only the columns they need, instead of parsing the multi-line CSV
    once per consumer.  Positions are fixed when written, so every consumer
    sees the same arrival order.  Returns the raw tables read back.

    A file that does not fit its table, or a damaged record, stops the load.  With
    ``audit_root`` they are left out and written there instead: see
    :func:`read_ledger`.
    """
    root = raw_root.rstrip("/")

    def stage(table: str) -> DataFrame:
        load = load_extracts(spark, f"{input_root.rstrip('/')}/{table}", table, with_position=True, quarantine=audit_root is not None)
        if audit_root is None:
            rows = load.all_files()
        else:
            rows, audit = load.rows, audit_root.rstrip("/")
            load.save_quarantine(f"{audit}/quarantine/{table}", mode="overwrite")
            load.rejected_frame().write.mode("overwrite").parquet(f"{audit}/rejected/table_name={table}")
            load.ledger().write.mode("overwrite").parquet(f"{audit}/ledger/table_name={table}")
        rows.write.mode("overwrite").parquet(f"{root}/{table}")
        return spark.read.parquet(f"{root}/{table}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(zip(TABLES, pool.map(stage, TABLES)))


def read_ledger(spark: SparkSession, audit_root: str) -> DataFrame:
    """What became of every record of every extract file in an audited load.

    One row per table and file: ``status`` (``loaded`` or ``rejected``),
    ``n_records`` in the file, ``n_loaded`` and ``n_quarantined``.  Beside the
    ledger lie ``rejected/`` (files with the columns they lack, add or repeat)
    and ``quarantine/<table>/`` (damaged records with file name and raw text).
    """
    schema = "table_name string, src_file string, status string, n_records long, n_loaded long, n_quarantined long"
    return spark.read.schema(schema).parquet(f"{audit_root.rstrip('/')}/ledger").select("table_name", "src_file", "status", "n_records", "n_loaded", "n_quarantined")


def star_builders(
    tables: Mapping[str, DataFrame],
    order_by: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> dict[str, Callable[[], DataFrame]]:
    """Functions building the seven dimensions and the fact, keyed by table name.

    Building a keyed dimension runs Spark jobs (the keys are numbered in
    parallel tasks), so tables are handed over as functions that a publisher
    can call concurrently.
    """
    builders: dict[str, Callable[[], DataFrame]] = {
        spec.name: partial(build_dimension, tables[spec.source], spec, order_by) for spec in DIMENSIONS
    }
    builders["fact_table"] = partial(salted_fact, tables, rows_per_task=rows_per_task)
    return builders


def build_star(
    tables: Mapping[str, DataFrame],
    order_by: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> dict[str, DataFrame]:
    """The seven dimensions and the fact, keyed by table name."""
    return {name: build() for name, build in star_builders(tables, order_by, rows_per_task).items()}


def publish_star(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    database: str = "hospital",
    formats: Sequence[str] = FORMATS,
    tables: Sequence[str] | None = None,
    raw_root: str | None = None,
    parallelism: int = 8,
    partition_by: Mapping[str, Sequence[str]] | None = None,
    audit_root: str | None = None,
) -> list[Published]:
    """Run the whole job and return what was written and registered.

    The extracts are first staged as Parquet raw tables under ``raw_root``
    (default ``<output_root>/_raw``).  ``tables`` limits the published
    tables (all eight by default); publishing only ``patient_dimension``
    gives the single-table delivery of :func:`publish_patient_dimension`.
    Up to ``parallelism`` tables are built and written at once.
    ``partition_by`` names the partition columns of tables that have some.
    Bad files and damaged records stop the job, unless ``audit_root`` is given: the
    star is then built from all others, and :func:`read_ledger` tells what was left out.
    """
    raw = stage_raw_tables(spark, input_root, raw_root or f"{output_root.rstrip('/')}/_raw", audit_root=audit_root)
    star = star_builders(raw, CSV_ARRIVAL_ORDER)
    chosen = {name: star[name] for name in (tables or star.keys())}
    return publish(
        spark, chosen, output_root, formats=formats, database=database, partition_by=partition_by, parallelism=parallelism
    )


def star_row_counts(spark: SparkSession, published: Sequence[Published]) -> DataFrame:
    """(table_name, format, row_count) of every published output, read by catalog name."""
    return row_counts(spark, published)


def publish_patient_dimension(
    spark: SparkSession,
    patients_extracts: str | Sequence[str],
    output_root: str,
    database: str = "hospital",
    formats: Sequence[str] = FORMATS,
) -> list[Published]:
    """The single-table delivery: patient extracts to the published patient dimension.

    Reads only the patients extracts, keeps the distinct patient rows and
    publishes them in every format as ``<database>.patient_dimension_<format>``.
    """
    patients = load_extracts(spark, patients_extracts, "patients").all_files()
    dims = build_dimensions({"patients": patients}, CSV_ARRIVAL_ORDER, specs=[PATIENT_DIMENSION])
    return publish(spark, dims, output_root, formats=formats, database=database)


def refresh_star(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    checkpoint_root: str,
    output_root: str,
    database: str = "hospital",
    formats: Sequence[str] = FORMATS,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> list[Published]:
    """Append newly landed extract files to the raw tables, then rebuild and republish the star.

    Only files no committed run has loaded are appended (see
    :mod:`starloom.streaming.ingest`).  The star is rebuilt from the complete
    raw tables, not from the new rows alone, so new rows pair with old ones
    in the fact and dimension keys are renumbered from 1.
    """
    raw = ingest_tables(spark, landing_root, raw_root, checkpoint_root)
    star = star_builders(raw, CSV_ARRIVAL_ORDER)
    return publish(spark, star, output_root, formats=formats, database=database, partition_by=partition_by)


def refresh_rewritten_star(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    output_root: str,
    database: str = "hospital",
    formats: Sequence[str] = FORMATS,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> list[Published]:
    """Like :func:`refresh_star`, for extract files that may be sent again under the same name.

    The rows of a new version take the place of all rows of the one before (see
    :mod:`starloom.sources.versions`).
    """

    def load(table: str) -> DataFrame:
        store, columns = f"{raw_root.rstrip('/')}/{table}", TABLE_COLUMNS[table]
        load_newest_versions(spark, f"{landing_root.rstrip('/')}/{table}", columns, store)
        return read_newest_versions(spark, columns, store)

    with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
        raw = dict(zip(TABLES, pool.map(load, TABLES)))
    return publish(spark, star_builders(raw, CSV_ARRIVAL_ORDER), output_root, formats=formats, database=database, partition_by=partition_by)
