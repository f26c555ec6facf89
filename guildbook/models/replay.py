"""A model that replays recorded calls to reproduce a run exactly, with no API cost."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from guildbook.functions.text import fingerprint
from guildbook.models.base import CallPolicy, ModelUnavailable, request_key_columns
from guildbook.models.calls import call_each
from guildbook.operators.joins import prefilter_by_keys

_RECORDED_COLUMNS = {"reply_id", "bio_text", "attempt", "http_status", "reply_text"}


@dataclass(frozen=True)
class ReplayModel:
    """Answers requests by joining to a ``model_replies`` table, so the recording can be of any size."""

    recorded: DataFrame
    name: str = "replay"

    def check(self) -> None:
        """Validate that the recorded calls have the columns required for a replay."""
        if missing_columns := _RECORDED_COLUMNS - set(self.recorded.columns):
            raise ModelUnavailable(
                f"The recorded calls lack the columns {sorted(missing_columns)}"
            )

    def answer(
        self, requests: DataFrame, attempt: int, policy: CallPolicy
    ) -> DataFrame:
        """Return the earliest recorded reply for each bio at this attempt, or a failed call if there is none.

        With a paced policy, replies pass through the same workers as live calls would, so a
        dry run is throttled the same way as a real one.
        """
        join_key = fingerprint(col("bio_text")).alias("bio_key")
        earliest_replies = (
            prefilter_by_keys(self.recorded, requests, "bio_text")
            .filter(col("attempt") == attempt)
            .groupBy(join_key)
            .agg(expr("min(struct(reply_id, http_status, reply_text)) AS reply"))
        )
        key_columns = request_key_columns(requests)
        replies = requests.select(*key_columns, join_key).join(
            earliest_replies, "bio_key", "left"
        )
        replies = replies.selectExpr(
            *key_columns, "reply.*", "reply IS NULL AS unrecorded"
        )
        return call_each(replies, lambda: dict, policy) if policy.is_paced else replies
