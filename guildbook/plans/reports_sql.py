"""Reference SQL defining the expected results of the queries in ``plans.reports``."""

from guildbook.plans.shared_sql import KNOWN_PERSONAS_SQL, PROFILES

TOTAL_MEMBERS = "SELECT count(*) AS total_members FROM members"

PERSONA_DISTRIBUTION = """
SELECT persona_type, count(*) AS member_count FROM member_personas WHERE is_current GROUP BY persona_type"""

AVERAGE_CONFIDENCE = "SELECT avg(confidence_score) AS average_confidence FROM member_personas WHERE is_current"

LOW_CONFIDENCE_COUNT = """
SELECT count(*) AS low_confidence FROM member_personas WHERE is_current AND confidence_score < 0.5"""

TOP_SKILLS = """
SELECT skill_name, count(*) AS links FROM member_skills JOIN skills USING (skill_id)
GROUP BY skill_name ORDER BY links DESC, skill_name LIMIT 10"""

STORE_STATISTICS = f"""
SELECT ({TOTAL_MEMBERS}) AS total_members,
       (SELECT coalesce(list(struct_pack(name := persona_type, count := member_count)
                             ORDER BY member_count DESC, persona_type), [])
        FROM ({PERSONA_DISTRIBUTION})) AS persona_distribution,
       ({AVERAGE_CONFIDENCE}) AS average_confidence,
       (SELECT coalesce(list(struct_pack(name := skill_name, count := links) ORDER BY links DESC, skill_name), [])
        FROM ({TOP_SKILLS})) AS top_skills"""

PERSONA_SUMMARY = """
SELECT persona_type, count(*) AS member_count, avg(confidence_score) AS mean_confidence,
       count(*) FILTER (confidence_score < 0.5) AS low_confidence,
       row_number() OVER (ORDER BY count(*) DESC, persona_type) AS position
FROM member_personas WHERE is_current GROUP BY persona_type"""

MODEL_PROMPT_COMPARISON = f"""
SELECT coalesce(model_name, '(none)') AS model_name, coalesce(prompt_version, '(none)') AS prompt_version,
       count(DISTINCT run_id) AS runs, count(*) AS classifications,
       count(*) FILTER (persona_type IN ('Unknown', 'Error')) AS fallbacks,
       count(*) FILTER (persona_type NOT IN ('Unknown', 'Error') AND persona_type NOT IN {KNOWN_PERSONAS_SQL}) AS unlisted,
       count(*) FILTER (confidence_score < 0.5) AS low_confidence, avg(confidence_score) AS mean_confidence
FROM member_personas JOIN enrichment_runs ON run_id = enrichment_version GROUP BY 1, 2"""

ENRICHMENT_BACKLOG = f"""
WITH {PROFILES}
SELECT member_id, member_name,
       CASE WHEN persona_type IS NULL THEN 'never' WHEN persona_type IN ('Unknown', 'Error') THEN 'fallback'
            WHEN persona_type NOT IN {KNOWN_PERSONAS_SQL} THEN 'unlisted'
            WHEN updated_at > classified_at THEN 'stale' END AS reason,
       persona_type, enrichment_version
FROM profiles WHERE reason IS NOT NULL"""

STORE_INTEGRITY_AUDIT = """
SELECT 'persona_without_member' AS check_name, count(*) AS violations
FROM member_personas ANTI JOIN members USING (member_id)
UNION ALL SELECT 'link_without_member', count(*) FROM member_skills ANTI JOIN members USING (member_id)
UNION ALL SELECT 'log_without_member', count(member_id) FROM processing_log ANTI JOIN members USING (member_id)
UNION ALL SELECT 'link_without_skill', count(*) FROM member_skills ANTI JOIN skills USING (skill_id)
UNION ALL
SELECT 'persona_without_run', count(*) FROM member_personas ANTI JOIN enrichment_runs ON run_id = enrichment_version
UNION ALL
SELECT 'log_name_mismatch', count(*) FROM processing_log l JOIN members m USING (member_id)
WHERE l.member_name != m.member_name
UNION ALL
SELECT 'wrong_current_flag', count(*)
FROM (FROM member_personas
      QUALIFY coalesce(is_current, false) != (persona_id = max(persona_id) OVER (PARTITION BY member_id)))"""

RUN_RECONCILIATION = """
WITH starts AS (SELECT run_timestamp, max(run_id) AS run_id FROM enrichment_runs GROUP BY run_timestamp),
placed AS (
    SELECT run_id, status FROM processing_log ASOF JOIN starts ON logged_at >= run_timestamp
    WHERE processing_stage = 'enrichment'
),
counted AS (
    SELECT *, (SELECT count(*) FROM placed p WHERE p.run_id = r.run_id AND p.status = 'success') AS logged_success,
              (SELECT count(*) FROM placed p WHERE p.run_id = r.run_id AND p.status = 'error') AS logged_errors,
              (SELECT count(*) FROM member_personas WHERE enrichment_version = r.run_id) AS persona_rows
    FROM enrichment_runs r
)
SELECT run_id,
       CASE WHEN status IS DISTINCT FROM 'completed' THEN 'unfinished'
            WHEN records_processed IS NULL OR records_processed != logged_success
                 OR records_processed != persona_rows THEN 'mismatch' END AS finding,
       records_processed, logged_success, logged_errors, persona_rows
FROM counted WHERE finding IS NOT NULL"""

FAILURE_STREAKS = """
WITH entries AS (
    SELECT *, count(*) FILTER (status != 'error') OVER (PARTITION BY member_id ORDER BY log_id) AS breaks,
           max(log_id) OVER (PARTITION BY member_id) AS last_log_id
    FROM processing_log WHERE processing_stage = 'enrichment' AND member_id IS NOT NULL
)
SELECT min(log_id) AS first_log_id, member_id, count(*) AS failures, arg_min(logged_at, log_id) AS started_at,
       arg_max(logged_at, log_id) AS ended_at, arg_max_null(error_message, log_id) AS last_error,
       max(log_id) = max(last_log_id) AS ongoing
FROM entries WHERE status = 'error' GROUP BY member_id, breaks HAVING count(*) >= 2"""

DUPLICATE_MEMBER_GROUPS = r"""
WITH keyed AS (
    SELECT member_id, member_name,
           array_to_string(list_sort(regexp_extract_all(lower(strip_accents(member_name)), '[\pL\pN]+')), ' ')
               AS match_key
    FROM members
)
SELECT *, count(*) OVER (PARTITION BY match_key) AS group_size,
       min(member_id) OVER (PARTITION BY match_key) AS first_member_id
FROM keyed WHERE match_key != '' QUALIFY group_size > 1"""

PERSONAS_AS_OF = f"""
WITH {PROFILES},
back_then AS (
    FROM member_personas SEMI JOIN members USING (member_id) WHERE created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY persona_id = max(persona_id) OVER (PARTITION BY member_id)
)
SELECT member_id, persona_type, confidence_score, enrichment_version,
       (SELECT coalesce(list(skill_name ORDER BY skill_name), []) FROM links l
        WHERE l.member_id = p.member_id AND l.enrichment_version = p.enrichment_version) AS skills,
       EXISTS (FROM member_personas later WHERE later.member_id = p.member_id AND later.persona_id > p.persona_id)
           AS superseded
FROM back_then p"""

PERSONA_SPELLS = """
WITH marked AS (
    SELECT *, persona_type IS DISTINCT FROM lag(persona_type) OVER (PARTITION BY member_id ORDER BY persona_id) AS opens
    FROM member_personas
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY member_id ORDER BY persona_id) AS spell FROM marked)
SELECT member_id, spell, persona_type, arg_min(created_at, persona_id) AS valid_from,
       lead(valid_from) OVER (PARTITION BY member_id ORDER BY spell) AS valid_to,
       count(*) AS classifications, arg_max(confidence_score, persona_id) AS last_confidence
FROM numbered GROUP BY member_id, spell, persona_type"""

PERSONA_TRANSITIONS = """
WITH steps AS (
    SELECT member_id, lag(persona_type) OVER (PARTITION BY member_id ORDER BY persona_id) AS from_persona,
           persona_type AS to_persona
    FROM member_personas WHERE persona_type NOT IN ('Unknown', 'Error')
)
SELECT from_persona, to_persona, count(*) AS transitions, count(DISTINCT member_id) AS member_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_persona) AS share
FROM steps WHERE from_persona IS NOT NULL GROUP BY from_persona, to_persona"""

PERSONA_TREND = """
WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(created_at)))::DATE AS made_in FROM member_personas
),
held AS (
    SELECT month_start, persona_type, confidence_score
    FROM dated JOIN (SELECT DISTINCT made_in AS month_start FROM dated) ON made_in <= month_start
    QUALIFY persona_id = max(persona_id) OVER (PARTITION BY member_id, month_start)
)
SELECT month_start, persona_type, count(*) AS member_count, count(*) FILTER (confidence_score < 0.5) AS low_confidence
FROM held GROUP BY month_start, persona_type"""

SKILL_CHANGES = f"""
WITH {PROFILES},
versions AS (
    SELECT member_id, list_sort(list(DISTINCT enrichment_version))[-2] AS old_version,
           max(enrichment_version) AS new_version
    FROM member_personas GROUP BY member_id HAVING count(DISTINCT enrichment_version) > 1
)
SELECT member_id, skill_name, if(max(enrichment_version) = new_version, 'added', 'dropped') AS change,
       old_version, new_version
FROM versions JOIN links USING (member_id) WHERE enrichment_version IN (old_version, new_version)
GROUP BY member_id, skill_name, old_version, new_version HAVING count(*) = 1"""
