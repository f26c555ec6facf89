"""Change data capture (CDC) for members between two store versions, for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from guildbook.operators.profiles import (
    current_personas,
    restrict_to_candidates,
    with_skills,
)
from guildbook.sources.store import Store
from guildbook.sources.tables import Table

# Maps each change feed field to its source profile column and data type.
TRACKED_COLUMNS = {
    "bio": ("bio_or_comment", "string"),
    "date": ("last_active_date", "date"),
    "persona": ("persona_type", "string"),
    "confidence": ("confidence_score", "double"),
}

MEMBER_CHANGES = Table(
    "member_changes",
    {"load_date": "date", "member_name": "string", "change": "string"}
    | {
        f"{prefix}_{name}": data_type
        for name, (_, data_type) in TRACKED_COLUMNS.items()
        for prefix in ("old", "new")
    }
    | {"added_skills": "array<string>", "member_id": "bigint", "run_id": "bigint"},
    part="load_date",
)
# Change type for an erased member. These rows have a load date and member ID, but no run ID or values.
DELETE = "delete"
PROCESSED_FILES = Table("fed_files", {"file_id": "bigint"})


def member_changes(before: Store, after: Store, affected_ids: DataFrame) -> DataFrame:
    """Return a row per distinct ``member_id`` in ``affected_ids`` that is new, changed or gained a skill.

    ``change`` is ``insert`` or ``update``. The tracked values (bio, activity date, current persona and confidence) are
    returned as ``old_`` and ``new_`` columns. ``added_skills`` lists skills not previously linked in any version.
    """

    def build_snapshot(store: Store, prefix: str) -> DataFrame:
        cohort = restrict_to_candidates(store, affected_ids)
        members = cohort.members.join(affected_ids, "member_id", "left_semi")
        return with_skills(
            members.join(current_personas(cohort), "member_id", "left"), cohort
        ).select(
            "member_id",
            col("member_name").alias(f"{prefix}_name"),
            col("skills").alias(f"{prefix}_skills"),
            *(
                col(column).alias(f"{prefix}_{name}")
                for name, (column, _) in TRACKED_COLUMNS.items()
            ),
        )

    is_unchanged = " AND ".join(
        f"old_{name} <=> new_{name}" for name in ("name", *TRACKED_COLUMNS)
    )
    return (
        build_snapshot(after, "new")
        .join(build_snapshot(before, "old"), "member_id", "left")
        .selectExpr(
            "* EXCEPT (old_skills, new_skills)",
            "IF(old_name IS NULL, 'insert', 'update') AS change",
            "array_except(new_skills, coalesce(old_skills, array())) AS added_skills",
        )
        .filter(f"NOT ({is_unchanged}) OR size(added_skills) > 0")
        .withColumnRenamed("new_name", "member_name")
        .drop("old_name")
    )
