"""Reference SQL defining the expected results of the queries in ``plans.writes``."""

from guildbook.plans.shared_sql import (
    ENRICHED_RECORDS,
    REFERENCE_TIME_SQL,
    PROFILES,
    SUBMITTED_RECORDS,
    UPLOADED_RECORDS,
)

_VERSION = "(SELECT coalesce(max(run_id), 0) + 1 FROM enrichment_runs)"

_MERGED_MEMBERS = f"""
winners AS (
    SELECT *, min(record_id) OVER (PARTITION BY member_name) AS first_seen FROM records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY member_name)
),
used_ids AS (
    SELECT member_id FROM members UNION SELECT member_id FROM member_personas
    UNION SELECT member_id FROM member_skills UNION SELECT member_id FROM processing_log
),
merged_members AS (
    SELECT member_name,
           coalesce(member_id, (SELECT coalesce(max(member_id), 0) FROM used_ids)
                               + row_number() OVER (PARTITION BY member_id ORDER BY first_seen)) AS member_id,
           w.bio_or_comment, w.last_active_date, w.raw_date,
           coalesce(created_at, {REFERENCE_TIME_SQL}) AS created_at, {REFERENCE_TIME_SQL} AS updated_at
    FROM winners w LEFT JOIN members USING (member_name)
    UNION ALL BY NAME
    FROM members ANTI JOIN winners USING (member_name)
)"""

_MERGED_HISTORY = """
added AS (SELECT member_id, e.* FROM enriched e JOIN merged_members USING (member_name) WHERE outcome != 'unstorable'),
history AS (
    SELECT member_id, [0, persona_id] AS place, persona_type, confidence_score, enrichment_version,
           CASE WHEN member_id IN (SELECT member_id FROM added) THEN false ELSE is_current END AS is_current
    FROM member_personas
    UNION ALL
    SELECT member_id, [1, record_id], persona, confidence_score, NULL,
           record_id = max(record_id) OVER (PARTITION BY member_id)
    FROM added
)"""

_SUBMITTED = f"WITH {SUBMITTED_RECORDS}, {ENRICHED_RECORDS}, {_MERGED_MEMBERS}, {_MERGED_HISTORY}"
_UPLOADED = (
    f"WITH {UPLOADED_RECORDS}, {ENRICHED_RECORDS}, {_MERGED_MEMBERS}, {_MERGED_HISTORY}"
)

FULL_ENRICHMENT_RUN = f"""{_UPLOADED},
personas AS (
    SELECT member_id, count(*) AS persona_rows, arg_max(persona_type, place) FILTER (is_current) AS persona_type,
           arg_max(confidence_score, place) FILTER (is_current) AS confidence_score
    FROM history GROUP BY member_id
),
owned AS (
    SELECT member_name, list(skill_name ORDER BY skill_name) AS names
    FROM (SELECT member_name, skill_name FROM record_skills
          UNION
          SELECT member_name, skill_name FROM member_skills JOIN members USING (member_id) JOIN skills USING (skill_id))
    GROUP BY member_name
)
SELECT member_name, bio_or_comment, last_active_date, persona_type, confidence_score,
       coalesce(persona_rows, 0) AS persona_rows, coalesce(names, []) AS skills
FROM merged_members LEFT JOIN personas USING (member_id) LEFT JOIN owned USING (member_name)"""

FIRST_RUN_SUMMARY = f"""
WITH {UPLOADED_RECORDS}, {ENRICHED_RECORDS},
latest AS (
    FROM enriched WHERE outcome != 'unstorable' QUALIFY record_id = max(record_id) OVER (PARTITION BY member_name)
)
SELECT 'persona' AS section, persona AS name, count(*) AS total, avg(confidence_score) AS mean_confidence
FROM latest GROUP BY persona
UNION ALL SELECT 'records', 'processed', count(*), NULL FROM enriched
UNION ALL SELECT 'records', 'enriched', count(*), NULL FROM enriched WHERE outcome != 'unstorable'
UNION ALL SELECT 'records', 'failed', count(*), NULL FROM enriched WHERE outcome = 'unstorable'
UNION ALL SELECT 'review', 'low_confidence', count(*), NULL FROM latest WHERE confidence_score < 0.5
UNION ALL (SELECT 'skill', skill_name, count(DISTINCT member_name) AS links, NULL
           FROM record_skills GROUP BY skill_name ORDER BY links DESC, skill_name LIMIT 10)"""

RERUN_UPLOADS = f"""{_UPLOADED},
replaced_links AS (
    FROM member_skills JOIN members USING (member_id) JOIN skills USING (skill_id)
    SEMI JOIN record_skills USING (member_name, skill_name) WHERE enrichment_version = {_VERSION}
),
growth(table_name, given, once, per_run) AS (
    SELECT 'members', count(*), (SELECT count(*) FROM merged_members) - count(*), 0 FROM members
    UNION ALL
    SELECT 'skills', count(*),
           (SELECT count(DISTINCT skill_name) FROM record_skills ANTI JOIN skills s USING (skill_name)), 0
    FROM skills
    UNION ALL
    SELECT 'member_skills', count(*), -(SELECT count(*) FROM replaced_links),
           (SELECT count(DISTINCT (member_name, skill_name)) FROM record_skills)
    FROM member_skills
    UNION ALL SELECT 'member_personas', count(*), 0, (SELECT count(*) FROM added) FROM member_personas
    UNION ALL SELECT 'enrichment_runs', count(*), 0, (SELECT least(count(*), 1) FROM records) FROM enrichment_runs
    UNION ALL SELECT 'processing_log', count(*), 0, (SELECT 2 * count(*) FROM records) FROM processing_log
)
SELECT after_run::INT AS after_run, table_name, given + least(after_run, 1) * once + after_run * per_run AS row_count,
       CASE WHEN table_name != 'member_personas' THEN NULL
            WHEN after_run = 0 THEN (SELECT count(*) FROM member_personas WHERE is_current)
            ELSE (SELECT count(*) FROM history WHERE is_current) END AS current_rows
FROM growth, range(3) steps(after_run)"""

RESUME_STOPPED_RUNS = f"""
WITH last_logged AS (FROM processing_log QUALIFY log_id = max(log_id) OVER (PARTITION BY member_id)),
starts AS (FROM enrichment_runs QUALIFY run_id = min(run_id) OVER (PARTITION BY run_timestamp)),
records AS (
    SELECT member_id AS record_id, run_id, bio_or_comment
    FROM last_logged l JOIN members USING (member_id) ASOF JOIN starts r ON l.logged_at <= r.run_timestamp
    WHERE processing_stage = 'ingestion' AND l.status = 'success' AND r.status = 'in_progress'
), {ENRICHED_RECORDS}
SELECT record_id AS member_id, run_id, outcome, persona AS persona_type, confidence_score FROM enriched"""

REENRICH_LOW_CONFIDENCE = f"""
WITH {PROFILES},
records AS (
    SELECT member_id AS record_id, bio_or_comment, persona_type AS old_persona, confidence_score AS old_confidence
    FROM profiles WHERE confidence_score < 0.5
), {ENRICHED_RECORDS}
SELECT record_id AS member_id, old_persona, old_confidence, outcome,
       if(outcome = 'unstorable', old_persona, persona) AS new_persona,
       if(outcome = 'unstorable', old_confidence, confidence_score) AS new_confidence,
       new_confidence < 0.5 AS still_low
FROM enriched"""

UPSERT_MEMBERS = (
    f"WITH {SUBMITTED_RECORDS}, {_MERGED_MEMBERS} SELECT * FROM merged_members"
)

EXTEND_SKILL_DICTIONARY = f"""{_SUBMITTED}
SELECT skill_name, skill_id, category, created_at, false AS is_new FROM skills
UNION ALL
SELECT skill_name,
       (SELECT coalesce(max(skill_id), 0) FROM (SELECT skill_id FROM skills UNION SELECT skill_id FROM member_skills))
       + row_number() OVER (ORDER BY skill_name),
       NULL, {REFERENCE_TIME_SQL}, true
FROM (SELECT skill_name FROM record_skills EXCEPT SELECT skill_name FROM skills)"""

APPEND_PERSONA_HISTORY = f"""{_SUBMITTED}
SELECT member_name, row_number() OVER (PARTITION BY member_id ORDER BY place) AS seq, persona_type, confidence_score,
       coalesce(enrichment_version, {_VERSION}) AS enrichment_version, is_current
FROM history JOIN merged_members USING (member_id)"""

MERGE_SKILL_LINKS = f"""{_SUBMITTED},
found AS (
    SELECT member_name, skill_name, {_VERSION} AS enrichment_version, arg_max(confidence_score, record_id) AS confidence
    FROM record_skills GROUP BY member_name, skill_name
)
SELECT * FROM found
UNION ALL
SELECT member_name, skill_name, enrichment_version, confidence
FROM member_skills JOIN members USING (member_id) JOIN skills USING (skill_id)
ANTI JOIN found USING (member_name, skill_name, enrichment_version)"""

APPEND_PROCESSING_LOG = f"""{_SUBMITTED}
SELECT record_id, processing_stage,
       (SELECT coalesce(max(log_id), 0) FROM processing_log) + row_number() OVER (ORDER BY record_id, step) AS log_id,
       member_id, member_name, if(step = 2 AND outcome = 'unstorable', 'error', 'success') AS status,
       if(status = 'error', 'The reply''s persona is not a string, or its skills are not a list of strings', NULL)
           AS error_message,
       {REFERENCE_TIME_SQL} AS logged_at
FROM enriched JOIN merged_members USING (member_name),
     (VALUES (1, 'ingestion'), (2, 'enrichment')) stages(step, processing_stage)"""

RUN_LEDGER = f"""{_SUBMITTED}
SELECT {_VERSION} - 1 + row_number() OVER (ORDER BY upload_id) AS run_id, upload_id, {REFERENCE_TIME_SQL} AS run_timestamp,
       'replay' AS model_name, 'v1.0' AS prompt_version, count(persona) AS records_processed, 'completed' AS status,
       printf('Successfully enriched %d records, %d failures', count(persona), count(*) - count(persona)) AS notes
FROM enriched GROUP BY upload_id
UNION ALL BY NAME
FROM enrichment_runs"""

PURGE_INACTIVE_MEMBERS = """
SELECT member_id, last_active_date,
       (SELECT count(*) FROM member_personas owned WHERE owned.member_id = m.member_id) AS persona_rows,
       (SELECT count(*) FROM member_skills owned WHERE owned.member_id = m.member_id) AS link_rows,
       (SELECT count(*) FROM processing_log owned WHERE owned.member_id = m.member_id) AS log_rows
FROM members m WHERE last_active_date < DATE '2023-07-01'"""

TABLE_STORE = """
SELECT 'member_personas' AS table_name, count(*) AS row_count, count(*) FILTER (is_current) AS current_rows
FROM member_personas
UNION ALL SELECT 'members', count(*), NULL FROM members
UNION ALL SELECT 'skills', count(*), NULL FROM skills
UNION ALL SELECT 'member_skills', count(*), NULL FROM member_skills
UNION ALL SELECT 'enrichment_runs', count(*), NULL FROM enrichment_runs
UNION ALL SELECT 'processing_log', count(*), NULL FROM processing_log"""

APPLY_CHANGE_FEED = f"SELECT * EXCLUDE (persona_rows) FROM ({FULL_ENRICHMENT_RUN})"

MEMBER_CHANGE_FEED = f"""
WITH {UPLOADED_RECORDS}, {ENRICHED_RECORDS}, {PROFILES},
days AS (SELECT file_id, DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INT AS load_date FROM csv_uploads),
stored AS (FROM profiles QUALIFY member_id = min(member_id) OVER (PARTITION BY member_name)),
states(member_name, load_date, bio, active, persona, confidence) AS (
    SELECT member_name, NULL, bio_or_comment, last_active_date, persona_type, confidence_score FROM stored
    UNION ALL
    SELECT member_name, load_date, arg_max(bio_or_comment, record_id), arg_max_null(last_active_date, record_id),
           arg_max(persona, record_id), arg_max(confidence_score, record_id)
    FROM enriched JOIN days USING (file_id) GROUP BY member_name, load_date
),
first_mentions AS (
    SELECT member_name, skill_name, min(load_date) AS load_date
    FROM record_skills JOIN days USING (file_id)
    ANTI JOIN (SELECT member_name, unnest(skills) AS skill_name FROM stored) USING (member_name, skill_name)
    GROUP BY member_name, skill_name
),
gains AS (SELECT member_name, load_date, list(skill_name ORDER BY skill_name) AS names FROM first_mentions GROUP BY ALL)
SELECT load_date, member_name, if(row_number() OVER so_far = 1, 'insert', 'update') AS change,
       lag(bio) OVER so_far AS old_bio, bio AS new_bio, lag(active) OVER so_far AS old_date, active AS new_date,
       lag(persona IGNORE NULLS) OVER so_far AS old_persona, coalesce(persona, old_persona) AS new_persona,
       lag(confidence IGNORE NULLS) OVER so_far AS old_confidence,
       coalesce(confidence, old_confidence) AS new_confidence, coalesce(names, []) AS added_skills
FROM states LEFT JOIN gains USING (member_name, load_date)
WINDOW so_far AS (PARTITION BY member_name ORDER BY load_date NULLS FIRST)
QUALIFY load_date IS NOT NULL AND (
    names IS NOT NULL OR old_bio IS DISTINCT FROM bio OR old_date IS DISTINCT FROM active
    OR old_persona IS DISTINCT FROM new_persona OR old_confidence IS DISTINCT FROM new_confidence
)"""
