"""Read and write JSON Lines exports for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

_DATETIME_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines to a new folder. Null fields are included, so all objects have the same keys."""
    df.write.options(ignoreNullFields=False, **_DATETIME_OPTIONS).json(path)


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON string in the same format as ``write_json``."""
    return df.select(
        to_json(struct("*"), {"ignoreNullFields": "false", **_DATETIME_OPTIONS}).alias(
            "line"
        )
    )


def read_json(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit schema. Malformed records raise an error instead of becoming nulls."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_DATETIME_OPTIONS)
        .json(paths)
    )


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines to a new folder and read it back."""
    write_json(df, path)
    return read_json(df.sparkSession, path, df.schema)
