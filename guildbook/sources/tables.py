"""Names and explicit schemas for the inputs, the CSV load outputs and the six stored tables. No schema is inferred."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from guildbook.sources import filesystem

# ID ranges are assigned to partitions round-robin, which caps a table's directory count even when IDs are sparse.
MAX_PARTITIONS = 1024
MEMBERS_PER_PARTITION = 1 << 20
MEMBER_PARTITION_EXPR = f"pmod(member_id DIV {MEMBERS_PER_PARTITION}, {MAX_PARTITIONS})"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and storage layout.

    ``part`` is the SQL expression the store partitions the table by, so a job can read and overwrite
    individual partitions. A table with a unique ``key`` is updated at row level instead.
    """

    name: str
    columns: dict[str, str]
    format: str = "parquet"
    part: str | None = None
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path_in(self, base_dir: str) -> str:
        """Return the table's path within a plain directory of tables."""
        return f"{base_dir.rstrip('/')}/{self.name}.{self.format}"

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the table from a plain directory of tables. The path is treated as a literal, not a glob."""
        return (
            spark.read.schema(self.schema)
            .format(self.format)
            .load(filesystem.escape_glob(self.path_in(base_dir)))
        )

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast the table's columns in schema order, followed by any SQL expressions in ``extra_exprs``."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ),
            *extra_exprs,
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``, which only needs the columns referenced by ``part``."""
        return {
            partition
            for (partition,) in df.selectExpr(f"CAST({self.part} AS string)")
            .distinct()
            .collect()
        }

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)


CSV_UPLOADS = Table(
    "csv_uploads",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    },
)
RAW_PROFILES = Table(
    "raw_profiles",
    {
        "record_id": "bigint",
        "upload_id": "bigint",
        "member_name": "string",
        "bio_or_comment": "string",
        "last_active_date": "string",
        "submitted_at": "timestamp",
    },
)
MODEL_REPLIES = Table(
    "model_replies",
    {
        "reply_id": "bigint",
        "bio_text": "string",
        "attempt": "int",
        "model_name": "string",
        "http_status": "int",
        "reply_text": "string",
        "latency_ms": "int",
        "called_at": "timestamp",
    },
)
PROMPT_CONFIGS = Table(
    "prompt_configs",
    {
        "prompt_version": "string",
        "system_context": "string",
        "enrichment_prompt": "string",
    },
)
SAVED_SEARCHES = Table(
    "saved_searches",
    {
        "search_id": "bigint",
        "location_text": "string",
        "min_confidence": "double",
        "recency_days": "int",
        "required_skills": "array<string>",
    },
)

CLEAN_RECORDS = Table(
    "clean_records",
    {
        "file_id": "bigint",
        "row_index": "bigint",
        "member_name": "string",
        "bio_or_comment": "string",
        "last_active_date": "date",
        "raw_date": "string",
        "ingestion_timestamp": "timestamp",
        "processing_status": "string",
    },
)
REJECTED_ROWS = Table(
    "rejected_rows",
    {
        "file_id": "bigint",
        "file_name": "string",
        "row_index": "bigint",
        "error": "string",
        "raw_data": "map<string, string>",
    },
    format="json",
)

MEMBERS = Table(
    "members",
    {
        "member_id": "bigint",
        "member_name": "string",
        "bio_or_comment": "string",
        "last_active_date": "date",
        "raw_date": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("member_id",),
)
SKILLS = Table(
    "skills",
    {
        "skill_id": "bigint",
        "skill_name": "string",
        "category": "string",
        "created_at": "timestamp",
    },
)
MEMBER_SKILLS = Table(
    "member_skills",
    {
        "member_id": "bigint",
        "skill_id": "bigint",
        "enrichment_version": "bigint",
        "confidence": "double",
        "created_at": "timestamp",
    },
    key=("member_id", "skill_id", "enrichment_version"),
)
# The persona history is partitioned to separate superseded rows from rows that may still be current.
LIVE, SUPERSEDED = "live", "superseded"
MEMBER_PERSONAS = Table(
    "member_personas",
    {
        "persona_id": "bigint",
        "member_id": "bigint",
        "persona_type": "string",
        "confidence_score": "double",
        "reasoning": "string",
        "enrichment_version": "bigint",
        "is_current": "boolean",
        "created_at": "timestamp",
    },
    part=f"if(is_current IS FALSE, '{SUPERSEDED}', '{LIVE}')",
    key=("persona_id",),
)
ENRICHMENT_RUNS = Table(
    "enrichment_runs",
    {
        "run_id": "bigint",
        "run_timestamp": "timestamp",
        "model_name": "string",
        "prompt_version": "string",
        "records_processed": "bigint",
        "status": "string",
        "notes": "string",
    },
    key=("run_id",),
)
PROCESSING_LOG = Table(
    "processing_log",
    {
        "log_id": "bigint",
        "member_id": "bigint",
        "member_name": "string",
        "processing_stage": "string",
        "status": "string",
        "error_message": "string",
        "logged_at": "timestamp",
    },
    key=("log_id",),
)

# Quarantine tables hold the full rows removed from a stored table by repairs, numbered in removal order, with reasons.
_QUARANTINE_COLUMNS = {"reasons": "array<string>", "quarantined_at": "timestamp"}
QUARANTINE_TABLES = {
    table: Table(
        f"quarantined_{name}",
        {"quarantine_id": "bigint"} | table.columns | _QUARANTINE_COLUMNS,
    )
    for name, table in {
        "personas": MEMBER_PERSONAS,
        "links": MEMBER_SKILLS,
        "log": PROCESSING_LOG,
    }.items()
}

INPUT_TABLES = (
    CSV_UPLOADS,
    RAW_PROFILES,
    MODEL_REPLIES,
    PROMPT_CONFIGS,
    SAVED_SEARCHES,
    *QUARANTINE_TABLES.values(),
)
STORED_TABLES = (
    MEMBERS,
    SKILLS,
    MEMBER_SKILLS,
    MEMBER_PERSONAS,
    ENRICHMENT_RUNS,
    PROCESSING_LOG,
)
