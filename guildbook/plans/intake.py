"""Queries that read, validate and normalize submitted member profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from guildbook.functions.dates import normalize_date
from guildbook.functions.text import normalize_name, value_of
from guildbook.jobs import ingest
from guildbook.operators import cleaning, csv_records, merges
from guildbook.plans.setting import REFERENCE_TIME, load_submitted_records
from guildbook.sources.scratch import new_scratch_path
from guildbook.sources.store import Store
from guildbook.sources.tables import CSV_UPLOADS, RAW_PROFILES
from guildbook.sources.uploads import read_uploads


def _read_and_split_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.split_files(read_uploads(spark, CSV_UPLOADS.path_in(data_dir)))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile columns of all uploads into one DataFrame of strings, regardless of header layout."""
    raw_rows = csv_records.read_cells(_read_and_split_uploads(spark, data_dir)).filter(
        "row_index IS NOT NULL"
    )
    return raw_rows.select(
        "file_id", "row_index", *csv_records.PROFILE_COLUMNS, "too_long"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, lowercased column names of each readable upload."""
    files = csv_records.describe_files(_read_and_split_uploads(spark, data_dir))
    return files.select(
        "file_id", posexplode("header").alias("column_index", "column_name")
    )


def csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload is readable and has the required columns before loading."""
    return csv_records.check_columns(_read_and_split_uploads(spark, data_dir)).drop(
        "file_name", "refusal"
    )


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the uploads and return the cleaned records it writes."""
    return ingest.ingest_csv(
        spark,
        CSV_UPLOADS.path_in(data_dir),
        new_scratch_path(spark, "load"),
        REFERENCE_TIME,
    ).records


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and any error for each submitted profile."""
    validated = cleaning.validate(RAW_PROFILES.read(spark, data_dir))
    return validated.selectExpr("record_id", "error IS NULL AS is_valid", "error")


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid profiles and return them with their rejection reason and raw values."""
    rejects = ingest.quarantine_profiles(
        RAW_PROFILES.read(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    raw_cols = (f"raw_data.{name}" for name in csv_records.PROFILE_COLUMNS)
    return rejects.select("record_id", "upload_id", "row_index", "error", *raw_cols)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw name with the normalized form that identifies the member."""
    raw_name = col("member_name")
    return RAW_PROFILES.read(spark, data_dir).select(
        "record_id",
        raw_name.alias("raw_name"),
        normalize_name(value_of(raw_name)).alias("member_name"),
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw activity date with its parsed value (null if unparseable)."""
    raw_date = col("last_active_date")
    return RAW_PROFILES.read(spark, data_dir).select(
        "record_id",
        raw_date.alias("raw_date"),
        normalize_date(raw_date).alias("last_active_date"),
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid profiles as normalized, typed records."""
    return load_submitted_records(spark, data_dir).drop("upload_id")


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted rows, rejected rows, missing or unparseable dates, and duplicate names per upload."""
    return cleaning.upload_quality(RAW_PROFILES.read(spark, data_dir))


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of the submitted profiles without modifying the store."""
    return merges.preview_upsert(
        Store.open(spark, data_dir).members, load_submitted_records(spark, data_dir)
    )
