"""Validate submitted profiles, reject invalid rows and normalize the rest into typed records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, when

from guildbook.functions.dates import normalize_date, resolve_now
from guildbook.functions.text import normalize_name, strip, value_of
from guildbook.operators.csv_records import PROFILE_COLUMNS
from guildbook.operators.ordering import with_row_number_per_key

# Rejection reasons; only the first that applies is reported.
TOO_MANY_FIELDS = "Too many fields"
MISSING_NAME = "Missing member name"
MISSING_BIO = "Missing bio/comment"

# The raw_date placeholder for a missing date, and the processing status of a clean record.
NO_DATE_CELL = "nan"
NORMALIZED = "normalized"

# Validation verdicts for a CSV row, or for a file with no rows.
ACCEPTED = "accepted"
REJECTED = "rejected"
EMPTY = "empty"
UNREADABLE = "unreadable"


def _missing_cell_error() -> Column:
    missing_name, missing_bio = (
        value_of(col(name)).isNull() for name in ("member_name", "bio_or_comment")
    )
    return when(missing_name, MISSING_NAME).when(missing_bio, MISSING_BIO)


def validate(profiles: DataFrame) -> DataFrame:
    """Add an ``error`` column that is null for valid rows. An invalid date never causes a rejection."""
    return profiles.withColumn("error", _missing_cell_error())


def _clean_columns(now: datetime | None) -> dict[str, Column]:
    raw_date = col("last_active_date")
    return {
        "member_name": normalize_name(col("member_name")),
        "bio_or_comment": strip(col("bio_or_comment")),
        "last_active_date": normalize_date(raw_date),
        "raw_date": coalesce(value_of(raw_date), lit(NO_DATE_CELL)),
        "ingestion_timestamp": lit(resolve_now(now)),
        "processing_status": lit(NORMALIZED),
    }


def clean_profiles(profiles: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the valid rows of a ``raw_profiles`` table as clean records, with ``record_id`` and ``upload_id``."""
    columns = (column.alias(name) for name, column in _clean_columns(now).items())
    return (
        validate(profiles)
        .filter("error IS NULL")
        .select("record_id", "upload_id", *columns)
    )


def clean_csv_rows(csv_rows: DataFrame, now: datetime | None = None) -> DataFrame:
    """Clean the output of ``csv_records.read_cells`` and assign each row a ``verdict`` in a single pass.

    Accepted rows are clean records, with an empty ``raw_date`` if the file has no date column. Rejected
    rows include ``error`` and ``raw_data``. The remaining verdicts mark empty or unreadable files.
    """
    error = when(col("too_long"), TOO_MANY_FIELDS).when(
        col("row_index").isNotNull(), _missing_cell_error()
    )
    verdict = (
        when(~col("readable"), UNREADABLE)
        .when(col("row_index").isNull(), EMPTY)
        .when(col("error").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    columns = _clean_columns(now) | {
        "verdict": verdict,
        "raw_data": expr("if(error IS NULL, NULL, raw_data)"),
    }
    columns["raw_date"] = when(col("has_date_column"), columns["raw_date"]).otherwise(
        ""
    )
    return (
        csv_rows.withColumn("error", error)
        .withColumns(columns)
        .drop("readable", "too_long", "has_date_column")
    )


def rejected_profiles(profiles: DataFrame) -> DataFrame:
    """Return the rejected rows of a ``raw_profiles`` table with their error and 0-based index within the upload.

    Only the two ID columns are sorted to compute the index, so accepted rows are never sorted in full.
    """
    indices = with_row_number_per_key(
        profiles.select("upload_id", "record_id"),
        "upload_id",
        ["record_id"],
        "row_index",
        0,
    )
    rejects = (
        validate(profiles)
        .filter("error IS NOT NULL")
        .join(indices.drop("upload_id"), "record_id")
    )
    extra_columns = [
        name
        for name in profiles.columns
        if name not in ("record_id", "upload_id", *PROFILE_COLUMNS)
    ]
    raw_data = struct(*PROFILE_COLUMNS, *extra_columns).alias("raw_data")
    return rejects.select("record_id", "upload_id", "row_index", "error", raw_data)


def upload_quality(profiles: DataFrame) -> DataFrame:
    """Count accepted rows, rejects by reason, missing and unparseable dates, and duplicate names per upload."""
    is_accepted = col("error").isNull()
    raw_date = col("last_active_date")
    has_date = value_of(raw_date).isNotNull()
    metrics = {
        "total_rows": lit(True),
        "accepted": is_accepted,
        "missing_name": col("error") == MISSING_NAME,
        "missing_bio": col("error") == MISSING_BIO,
        "no_date": is_accepted & ~has_date,
        "bad_date": is_accepted & has_date & normalize_date(raw_date).isNull(),
    }
    counts_by_name = (
        validate(profiles)
        .groupBy("upload_id", normalize_name(col("member_name")))
        .agg(*(count_if(condition).alias(name) for name, condition in metrics.items()))
    )
    return counts_by_name.groupBy("upload_id").agg(
        *(F.sum(name).alias(name) for name in metrics),
        expr("sum(greatest(accepted - 1, 0)) AS repeated_names")
    )
