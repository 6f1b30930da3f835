"""Queries over the landing zone and the Bronze history."""

from pyspark.sql import DataFrame, SparkSession

from cartilha import tables
from cartilha.lake import Lake
from cartilha.plans import delivery_checks, delivery_profile, history, ingest
from cartilha.queries.inputs import load_packed_delivery
from cartilha.sources.archive import Archive
from cartilha.sources.bronze import Bronze
from cartilha.sources.snapshots import SNAPSHOT


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery's expected, extra and missing files, with their sizes."""
    return delivery_checks.build_file_inventory(load_packed_delivery(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files whose header differs from their table's schema."""
    return delivery_checks.detect_header_drift(load_packed_delivery(spark, data_dir))


def landing_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files that can't be ingested, with the reason, so that redelivery can be requested."""
    return delivery_checks.find_failed_files(load_packed_delivery(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type from its raw strings and include a sample value."""
    return delivery_checks.infer_column_types(load_packed_delivery(spark, data_dir))


def source_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all profiles of the delivery into one long-format report."""
    return delivery_profile.build_profile_report(load_packed_delivery(spark, data_dir))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered municipal results into one typed DataFrame, regardless of each file's column order."""
    return load_packed_delivery(spark, data_dir).records(tables.MUNICIPAL_RESULTS)


def bronze_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery into an empty Bronze layer and count what was written, quarantined, failed or missing."""
    lake = Lake.scratch(spark)
    ingest.ingest(lake, load_packed_delivery(spark, data_dir)).raise_errors()
    return lake.table(ingest.INGEST_AUDIT).read().drop(SNAPSHOT)


def bronze_pupil_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every load of the student microdata as CSV snapshots and read back the latest for each year."""
    lake = Lake.scratch(spark)
    lake.snapshots.append(
        tables.STUDENTS, Archive(spark, data_dir).read(tables.STUDENTS)
    )
    return lake.bronze.newest(tables.STUDENTS)


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot by table and year, with its size and whether Silver would read it."""
    return history.build_snapshot_catalog(Bronze.archived(spark, data_dir))


def snapshot_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipal results that were inserted, deleted or updated between consecutive loads."""
    loads = Bronze.archived(spark, data_dir).history(tables.MUNICIPAL_RESULTS)
    return history.find_rate_revisions(loads, tables.MUNICIPALITY)


def lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per year that resolve differently with the latest lookups than with the previous ones."""
    return history.compute_lookup_change_impact(Bronze.archived(spark, data_dir))
