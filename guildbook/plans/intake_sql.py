"""Reference SQL defining the expected results of the queries in ``plans.intake``."""

from guildbook.plans.shared_sql import (
    CSV_ROWS,
    REFERENCE_TIME_SQL,
    SUBMITTED_RECORDS,
    UPLOADED_RECORDS,
    dated,
    null_if_missing_sql,
    titled,
)

CSV_SCAN = f"WITH {CSV_ROWS} SELECT * EXCLUDE (has_date) FROM csv_rows"

NORMALIZE_HEADERS = f"""
WITH {CSV_ROWS}
SELECT file_id, (generate_subscripts(header, 1) - 1)::INT AS column_index, unnest(header) AS column_name FROM headers"""

CSV_SCHEMA_CHECK = f"""
WITH {CSV_ROWS},
checked AS (
    SELECT file_id, len(header)::INT AS column_count, count(*) - 1 AS row_count,
           list_filter(['member_name', 'bio_or_comment', 'last_active_date'],
                       lambda name: NOT list_contains(header, name)) AS missing_columns
    FROM headers JOIN lines USING (file_id) GROUP BY file_id, header
)
SELECT file_id,
       CASE WHEN column_count IS NULL THEN 'unreadable' WHEN missing_columns = [] THEN 'ok'
            ELSE 'missing_columns' END AS status,
       column_count, row_count, missing_columns
FROM csv_uploads LEFT JOIN checked USING (file_id)"""

INGEST_CSV_UPLOADS = f"""
WITH {UPLOADED_RECORDS}
SELECT * EXCLUDE (record_id), {REFERENCE_TIME_SQL} AS ingestion_timestamp, 'normalized' AS processing_status FROM records"""

VALIDATE_RECORDS = f"WITH {SUBMITTED_RECORDS} SELECT record_id, error IS NULL AS is_valid, error FROM validated"

REJECT_QUARANTINE = f"""
WITH {SUBMITTED_RECORDS}
SELECT record_id, upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY record_id) - 1 AS row_index,
       error, member_name, bio_or_comment, last_active_date
FROM validated QUALIFY error IS NOT NULL"""

NORMALIZE_NAMES = f"""
SELECT record_id, r.member_name AS raw_name, {titled(null_if_missing_sql('r.member_name'))} AS member_name FROM raw_profiles r"""

NORMALIZE_DATES = f"""
SELECT record_id, r.last_active_date AS raw_date, {dated('r.last_active_date')} AS last_active_date
FROM raw_profiles r"""

NORMALIZE_RECORDS = f"""
WITH {SUBMITTED_RECORDS}
SELECT * EXCLUDE (upload_id), {REFERENCE_TIME_SQL} AS ingestion_timestamp, 'normalized' AS processing_status FROM records"""

UPLOAD_QUALITY_REPORT = f"""
WITH {SUBMITTED_RECORDS}
SELECT v.upload_id, count(*) AS total_rows, count(r.record_id) AS accepted,
       count(*) FILTER (error = 'Missing member name') AS missing_name,
       count(*) FILTER (error = 'Missing bio/comment') AS missing_bio,
       count(*) FILTER (raw_date = 'nan') AS no_date,
       count(*) FILTER (raw_date != 'nan' AND r.last_active_date IS NULL) AS bad_date,
       count(r.record_id) - count(DISTINCT r.member_name) AS repeated_names
FROM validated v LEFT JOIN records r ON r.record_id = v.record_id GROUP BY v.upload_id"""

UPSERT_PREVIEW = f"""
WITH {SUBMITTED_RECORDS}
SELECT member_name, member_id, record_id, count(*) OVER (PARTITION BY member_name) AS record_count,
       CASE WHEN member_id IS NULL THEN 'insert'
            WHEN r.bio_or_comment = m.bio_or_comment
                 AND r.last_active_date IS NOT DISTINCT FROM m.last_active_date THEN 'unchanged'
            ELSE 'update' END AS change,
       m.last_active_date IS NOT NULL AND coalesce(r.last_active_date < m.last_active_date, true) AS loses_date
FROM records r LEFT JOIN members m USING (member_name)
QUALIFY record_id = max(record_id) OVER (PARTITION BY member_name)"""
