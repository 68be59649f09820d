"""Jobs over the export tree: discovery, parsing, stacking and ingest.

Each function takes a session and a study root holding
``export_files.parquet`` (the export tree as a table of files).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import daily as M
from pulsegrid.operators import quality as Q
from pulsegrid.operators.clean import add_time_columns, validate_observations
from pulsegrid.operators.dedupe import READ_ORDER, SAMPLE_KEY, dedupe_audit, first_in_read_order
from pulsegrid.plans.daily import daily_parts_from
from pulsegrid.session import scratch_path
from pulsegrid.sources import exports as X
from pulsegrid.sources.folder import export_files_from_tree
from pulsegrid.sources.stage import publish, with_type_key, write_by_type, write_stage
from pulsegrid.sources.tables import export_files


def _files(spark: SparkSession, root: str) -> DataFrame:
    return export_files(spark, root)


def discover_exports(spark: SparkSession, root: str) -> DataFrame:
    return X.discover_exports(_files(spark, root))


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    return X.read_exports(_files(spark, root))


def export_provenance(spark: SparkSession, root: str) -> DataFrame:
    return X.export_provenance(_files(spark, root))


def skipped_export_files(spark: SparkSession, root: str) -> DataFrame:
    return X.skipped_export_files(_files(spark, root))


def clean_column_names(spark: SparkSession, root: str) -> DataFrame:
    return X.clean_column_names(_files(spark, root))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    return X.coerce_numeric(X.read_exports(_files(spark, root)))


def first_rows(stacked: DataFrame) -> DataFrame:
    """Kept samples of stacked exports: the first per sample key in read order."""
    return first_in_read_order(stacked, SAMPLE_KEY, READ_ORDER).drop("line_no")


def ingest_exports(files: DataFrame) -> DataFrame:
    """Kept samples of the export tree, without storing anything."""
    return first_rows(X.spread_fields(X.stack_exports(files)))


def export_dedupe_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stacked data lines before and after dropping repeated samples."""
    return dedupe_audit(X.stack_exports(_files(spark, root)))


def ingest_files(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Stage export files and return the stored raw observation table.

    Writes under ``out``, replacing earlier output: ``raw_observations``,
    ``qc_counts``, ``dedupe_audit`` (rows before and after dedup) and
    ``skipped_files`` (files without header or rows, which never reach the
    raw table).  The text is read and parsed once; everything else reads the
    parsed rows.
    """
    path = scratch_path(spark, "parsed-exports")
    write_stage(X.parse_exports(files), path)
    parsed = spark.read.parquet(path)
    skipped = parsed.filter("skipped IS NOT NULL")
    write_stage(skipped.select(F.col("source_path").alias("path"), F.col("skipped").alias("reason")), f"{out}/skipped_files")
    stacked = parsed.filter("skipped IS NULL").drop("skipped")
    write_stage(first_rows(X.spread_fields(stacked)), f"{out}/raw_observations")
    raw = spark.read.parquet(f"{out}/raw_observations")
    write_stage(Q.qc_counts(raw), f"{out}/qc_counts")
    write_stage(dedupe_audit(stacked), f"{out}/dedupe_audit")
    return raw


def export_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """:func:`ingest_files` for a study's table of export files."""
    return ingest_files(spark, _files(spark, root), out or scratch_path(spark, "export-ingest"))


def export_folder_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """:func:`ingest_files` for an export folder as it was downloaded."""
    return ingest_files(spark, export_files_from_tree(spark, folder), out or scratch_path(spark, "folder-ingest"))


def ingest_by_type(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """From export files straight to the clean tables by type, ``out``/clean_by_type.

    The rows are those of :func:`ingest_files` with UTC and local times, one
    partition for each type key; no table is stored in between.  They are written
    beside the earlier tables and take their place once checked: without rows, or
    without any timestamp, the job fails and the earlier tables stay.
    """
    stacked = X.spread_fields(X.stack_exports(files), X.further_fields(files))
    clean = with_type_key(first_rows(stacked))
    columns = clean.columns
    clean = add_time_columns(spark, clean)
    columns += [c for c in clean.columns if c not in columns]
    staged = f"{out.rstrip('/')}/clean_by_type.staged-{uuid.uuid4().hex[:12]}"
    write_by_type(clean, staged)
    validate_observations(spark.read.schema(clean.schema).parquet(staged))
    publish(spark, staged, f"{out}/clean_by_type")
    return spark.read.parquet(f"{out}/clean_by_type").select(columns)


def export_ingest_by_type(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """:func:`ingest_by_type` for a study's table of export files."""
    return ingest_by_type(spark, _files(spark, root), out or scratch_path(spark, "ingest-by-type"))


def end_to_end_daily_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From export files to the combined daily table in one run.

    Ingests the tree (raw table), fails if that is unusable, adds time columns
    (clean table, also written by type), derives the five daily metric tables, joins them and
    checks for duplicate days; every stage is written under ``out``.
    """
    out = out or scratch_path(spark, "end-to-end")
    raw = export_ingest(spark, root, f"{out}/ingest")
    validate_observations(raw)
    clean = add_time_columns(spark, raw)
    write_stage(clean, f"{out}/clean_observations")
    stored = spark.read.parquet(f"{out}/clean_observations")
    write_by_type(stored, f"{out}/clean_by_type")
    parts = daily_parts_from(spark, stored)
    for name, table in parts.items():
        write_stage(table, f"{out}/{name}")
    stored_parts = [spark.read.parquet(f"{out}/{name}") for name in parts]
    write_stage(M.combine_daily(*stored_parts), f"{out}/daily_all")
    daily = spark.read.parquet(f"{out}/daily_all")
    write_stage(M.duplicate_days(daily), f"{out}/daily_duplicate_check")
    return daily


# ---------------------------------------------------------- reference SQL
# DuckDB statements over export_files, line by line.

_EXPORT_CTES = r"""
WITH f AS (
  SELECT path, content FROM export_files
  WHERE len(string_split(path, '/')) = 4
    AND starts_with(string_split(path, '/')[3], 'garmin-')
    AND ends_with(lower(string_split(path, '/')[4]), '.csv')
), l AS (
  SELECT path, generate_subscripts(string_split(content, chr(10)), 1) AS line_no,
         unnest(string_split(content, chr(10))) AS raw_line
  FROM f
), l2 AS (
  SELECT path, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM l
), h AS (
  SELECT path, min(line_no) AS hpos FROM l2
  WHERE line_no <= 200 AND starts_with(line, 'timezone,unixTimestampInMs,isoDate,deviceType')
  GROUP BY path
), hdr AS (
  SELECT h.path, h.hpos, l2.line AS header FROM h JOIN l2 ON l2.path = h.path AND l2.line_no = h.hpos
), cols AS (
  SELECT path, generate_subscripts(string_split(header, ','), 1) AS ci,
         unnest(string_split(header, ',')) AS col FROM hdr
), data AS (
  SELECT l2.path, l2.line_no, string_split(l2.line, ',') AS fields
  FROM l2 JOIN h ON l2.path = h.path WHERE l2.line_no > h.hpos AND trim(l2.line) <> ''
)"""

DISCOVER_EXPORTS_SQL = _EXPORT_CTES + "\nSELECT path FROM f"

EXPORT_PROVENANCE_SQL = _EXPORT_CTES + """
SELECT path, string_split(path, '/')[2] AS participant_id, string_split(path, '/')[2] AS participant_folder,
       string_split(path, '/')[1] AS batch_folder, string_split(path, '/')[3] AS data_type,
       string_split(path, '/')[4] AS source_file, path AS source_path
FROM f"""

READ_EXPORTS_SQL = _EXPORT_CTES + """
SELECT d.path, CAST(d.line_no AS INTEGER) AS line_no, trim(c.col) AS "column",
       CASE WHEN trim(d.fields[c.ci]) IN ('', 'NA') THEN NULL ELSE trim(d.fields[c.ci]) END AS value
FROM data d JOIN cols c ON c.path = d.path"""

SKIPPED_EXPORT_FILES_SQL = _EXPORT_CTES + """
SELECT f.path, CASE WHEN h.path IS NULL THEN 'no_header' ELSE 'no_rows' END AS reason
FROM f LEFT JOIN h ON h.path = f.path
WHERE h.path IS NULL OR NOT EXISTS (SELECT 1 FROM data WHERE data.path = f.path)"""
