"""Reference SQL for the expected results of the queries in ``plans.streams`` once all input is processed."""

from guildbook.plans.shared_sql import (
    ENRICHED_RECORDS,
    SUBMITTED_RECORDS,
    UPLOADED_RECORDS,
)
from guildbook.plans.writes_sql import UPSERT_MEMBERS

STREAM_INGEST_CSV = f"""
WITH {UPLOADED_RECORDS}
SELECT file_id, file_id IN (SELECT file_id FROM headers) AS readable, count(record_id) AS accepted,
       count(too_long) - count(record_id) AS rejected, count(records.last_active_date) AS dated
FROM csv_uploads LEFT JOIN csv_rows USING (file_id) LEFT JOIN records USING (file_id, row_index) GROUP BY file_id"""

STREAM_UPSERT_MEMBERS = f"""
SELECT * EXCLUDE (created_at, updated_at)
FROM ({UPSERT_MEMBERS})
LEFT JOIN (WITH {SUBMITTED_RECORDS} SELECT member_name, max(record_id) AS last_record_id FROM records GROUP BY ALL)
USING (member_name)"""

STREAM_ENRICHMENT = f"""
WITH {SUBMITTED_RECORDS}, {ENRICHED_RECORDS}
SELECT member_name, arg_max(persona, record_id) AS persona_type,
       arg_max(confidence_score, record_id) AS confidence_score, count(*) AS persona_rows,
       (SELECT coalesce(list_sort(list(DISTINCT skill_name)), []) FROM record_skills r
        WHERE r.member_name = e.member_name) AS skills
FROM enriched e WHERE outcome != 'unstorable' GROUP BY member_name"""

STREAM_ERROR_RATES = """
SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_date, processing_stage, count(*) AS log_rows,
       count(*) FILTER (status = 'error') AS errors, errors / log_rows AS error_rate
FROM processing_log GROUP BY 1, 2"""

STREAM_REVIEW_QUEUE = """
SELECT member_id, persona_id, persona_type, confidence_score,
       count(*) FILTER (confidence_score < 0.5) OVER (PARTITION BY member_id) AS times_low
FROM member_personas QUALIFY persona_id = max(persona_id) OVER (PARTITION BY member_id) AND confidence_score < 0.5"""

STREAM_ENRICHMENT_LAG = """
WITH loads AS (
    FROM processing_log WHERE processing_stage = 'ingestion' AND status = 'success' AND member_id IS NOT NULL
),
enrichments AS (FROM processing_log WHERE processing_stage = 'enrichment')
SELECT l.log_id, l.member_id, e.status AS enrichment_status, epoch_us(e.logged_at) - epoch_us(l.logged_at) AS lag_micros
FROM loads l LEFT JOIN enrichments e
  ON e.member_id = l.member_id AND epoch_us(e.logged_at) - epoch_us(l.logged_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY l.log_id ORDER BY e.logged_at, e.log_id) = 1"""

STREAM_RATE_LIMIT_BURSTS = """
WITH limited AS (SELECT DISTINCT reply_id, model_name, attempt, called_at FROM model_replies WHERE http_status = 429),
spaced AS (
    SELECT *, epoch_us(called_at) - lag(epoch_us(called_at)) OVER (PARTITION BY model_name ORDER BY called_at) AS gap
    FROM limited
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY model_name ORDER BY called_at) AS burst FROM spaced
)
SELECT model_name, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS calls,
       count(*) FILTER (attempt = 3) AS last_attempts
FROM numbered GROUP BY model_name, burst"""
