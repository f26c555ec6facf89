"""Reference SQL defining the expected results of the queries in ``plans.repairs``."""

from guildbook.plans.reports_sql import DUPLICATE_MEMBER_GROUPS
from guildbook.plans.shared_sql import (
    DATE_PATTERNS,
    null_if_missing_sql,
    normalize_whitespace_sql,
    titled,
)
from guildbook.plans.skills_sql import SKILL_SPELLING_CLUSTERS

REPAIR_STORE = """
WITH personas AS (SELECT 'member_personas' AS table_name, persona_id::VARCHAR AS row_key, * FROM member_personas),
links AS (
    SELECT 'member_skills' AS table_name, concat_ws('/', member_id, skill_id, enrichment_version) AS row_key, *
    FROM member_skills
),
failures AS (
    SELECT table_name, row_key, member_id, 'persona_without_member' AS reason
    FROM personas ANTI JOIN members USING (member_id)
    UNION ALL SELECT table_name, row_key, member_id, 'persona_without_run'
    FROM personas ANTI JOIN enrichment_runs ON run_id = enrichment_version
    UNION ALL SELECT table_name, row_key, member_id, 'link_without_member'
    FROM links ANTI JOIN members USING (member_id)
    UNION ALL SELECT table_name, row_key, member_id, 'link_without_skill'
    FROM links ANTI JOIN skills USING (skill_id)
    UNION ALL SELECT 'processing_log', log_id::VARCHAR, member_id, 'log_without_member'
    FROM processing_log ANTI JOIN members USING (member_id) WHERE member_id IS NOT NULL
)
SELECT table_name, row_key, member_id, 'quarantined' AS action, list(reason ORDER BY reason) AS reasons
FROM failures GROUP BY table_name, row_key, member_id
UNION ALL
SELECT table_name, row_key, member_id, if(is_current, 'flag_cleared', 'flag_set'), ['wrong_current_flag']
FROM personas ANTI JOIN failures USING (table_name, row_key)
QUALIFY coalesce(is_current, false) != (persona_id = max(persona_id) OVER (PARTITION BY member_id))"""

MERGE_DUPLICATE_MEMBERS = f"""
WITH mapped AS (
    SELECT members.*, coalesce(first_member_id, member_id) AS survivor, first_member_id IS NOT NULL AS is_merged
    FROM members LEFT JOIN ({DUPLICATE_MEMBER_GROUPS}) USING (member_id)
),
latest AS (FROM mapped QUALIFY row_number() OVER (PARTITION BY survivor ORDER BY updated_at DESC, member_id DESC) = 1)
SELECT m.member_id, m.member_name, l.bio_or_comment, l.last_active_date, l.raw_date, m.created_at, l.updated_at,
       (SELECT coalesce(list(member_id ORDER BY member_id), []) FROM mapped
        WHERE survivor = m.member_id AND member_id != survivor) AS merged_ids,
       (SELECT max(persona_id) FROM member_personas JOIN mapped USING (member_id)
        WHERE survivor = m.member_id AND (is_merged OR is_current)) AS current_persona_id,
       (SELECT count(*) FROM member_personas JOIN mapped USING (member_id)
        WHERE survivor = m.member_id) AS persona_rows,
       (SELECT count(DISTINCT (skill_id, enrichment_version)) FROM member_skills JOIN mapped USING (member_id)
        WHERE survivor = m.member_id) AS link_rows,
       (SELECT count(*) FROM processing_log JOIN mapped USING (member_id) WHERE survivor = m.member_id) AS log_rows
FROM members m JOIN latest l ON l.survivor = m.member_id"""

CONSOLIDATE_SKILLS = f"""
WITH survivors AS (
    SELECT skill_id,
           first(skill_id) OVER (PARTITION BY canonical_name ORDER BY uses DESC, skill_name, skill_id) AS survivor
    FROM skills JOIN ({SKILL_SPELLING_CLUSTERS}) USING (skill_name)
),
moved AS (
    SELECT member_id, coalesce(survivor, skill_id) AS new_id, enrichment_version,
           first(confidence ORDER BY created_at DESC, skill_id DESC) AS confidence, count(*) AS source_links
    FROM member_skills LEFT JOIN survivors USING (skill_id) GROUP BY ALL
)
SELECT member_id, new_id AS skill_id, enrichment_version, skill_name, confidence, source_links
FROM moved LEFT JOIN skills ON skills.skill_id = new_id"""

ROLL_BACK_RUNS = """
WITH withdrawn AS (SELECT run_id AS enrichment_version FROM enrichment_runs WHERE prompt_version = 'v2.0'),
losses AS (
    SELECT member_id, count(persona_id) AS personas_removed, count(skill_id) AS links_removed
    FROM (FROM member_personas UNION ALL BY NAME FROM member_skills) SEMI JOIN withdrawn USING (enrichment_version)
    GROUP BY member_id
),
earlier AS (
    SELECT member_id, arg_max(persona_type, persona_id) AS old_persona
    FROM member_personas WHERE is_current GROUP BY member_id
),
later AS (
    SELECT member_id, persona_type AS new_persona, confidence_score AS new_confidence, enrichment_version AS new_version
    FROM member_personas JOIN losses USING (member_id) ANTI JOIN withdrawn USING (enrichment_version)
    WHERE is_current OR personas_removed > 0
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY persona_id DESC) = 1
),
kept_skills AS (
    SELECT member_id, list_sort(list(DISTINCT skill_name)) AS names
    FROM member_skills JOIN skills USING (skill_id) ANTI JOIN withdrawn USING (enrichment_version) GROUP BY member_id
)
SELECT member_id, personas_removed, links_removed, old_persona, new_persona, new_confidence, new_version,
       coalesce(names, []) AS skills
FROM losses LEFT JOIN earlier USING (member_id) LEFT JOIN later USING (member_id)
LEFT JOIN kept_skills USING (member_id)"""

_BACKFILL_DATE_PATTERNS = (
    *DATE_PATTERNS,
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d\d?/\d\d?/\d\d", "%m/%d/%y"),
    (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
    (r"[A-Za-z]{3} \d\d?, \d{4}", "%b %d, %Y"),
)
_BACKFILL_DATE_EXPRS = ", ".join(
    f"if(regexp_full_match(typed, '{regex}') AND typed NOT LIKE '%0000%', try_strptime(typed, '{date_format}')::DATE, NULL)"
    for regex, date_format in _BACKFILL_DATE_PATTERNS
)

BACKFILL_ACTIVITY_DATES = f"""
SELECT member_id, raw_date, list_any_value(days) AS last_active_date,
       list_position(list_transform(days, lambda day: day IS NOT NULL), true) AS format_position
FROM (SELECT member_id, raw_date, {normalize_whitespace_sql('raw_date')} AS typed, [{_BACKFILL_DATE_EXPRS}] AS days
      FROM members WHERE last_active_date IS NULL AND {null_if_missing_sql('raw_date')} IS NOT NULL)"""


def _union_keyed_rows_sql(personas_table: str, links_table: str, log_table: str) -> str:
    """Build SQL that unions the persona, skill link and log tables, adding ``table_name`` and ``row_key`` columns."""
    return f"""
    SELECT 'member_personas' AS table_name, persona_id::VARCHAR AS row_key, * FROM {personas_table}
    UNION ALL BY NAME
    SELECT 'member_skills' AS table_name, concat_ws('/', member_id, skill_id, enrichment_version) AS row_key, *
    FROM {links_table}
    UNION ALL BY NAME
    SELECT 'processing_log' AS table_name, log_id::VARCHAR AS row_key, * FROM {log_table}"""


_STORED_ROWS = _union_keyed_rows_sql(
    "member_personas", "member_skills", "processing_log"
)

REATTACH_MISFILED_ROWS = f"""
WITH owners AS (SELECT member_name, min(member_id) AS owner FROM members GROUP BY member_name HAVING count(*) = 1),
witnesses AS (FROM processing_log LEFT JOIN owners USING (member_name) WHERE processing_stage = 'enrichment'),
placed AS (
    SELECT r.*, coalesce(o.owner, w.owner, r.member_id) AS new_member_id
    FROM ({_STORED_ROWS}) r LEFT JOIN owners o USING (member_name)
    LEFT JOIN witnesses w
        ON w.member_id = r.member_id AND epoch_us(w.logged_at) - epoch_us(r.created_at) BETWEEN 0 AND 1000000
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY w.logged_at, w.log_id) = 1
)
SELECT table_name, row_key, member_id AS old_member_id, new_member_id,
       skill_id IS NULL OR 1 = row_number() OVER (
           PARTITION BY new_member_id, skill_id, enrichment_version ORDER BY created_at DESC, member_id DESC
       ) AS kept,
       persona_id = max(persona_id) OVER (PARTITION BY new_member_id) AS is_current
FROM placed QUALIFY member_id != new_member_id"""

RESTORE_QUARANTINED_ROWS = f"""
WITH stored AS ({_STORED_ROWS}),
checked AS (
    SELECT * EXCLUDE (reasons), list_filter([
        if(member_id NOT IN (SELECT member_id FROM members) AND member_id IS NOT NULL,
           CASE table_name WHEN 'member_personas' THEN 'persona' WHEN 'member_skills' THEN 'link' ELSE 'log' END
           || '_without_member', NULL),
        if(skill_id NOT IN (SELECT skill_id FROM skills) AND skill_id IS NOT NULL, 'link_without_skill', NULL),
        if(enrichment_version NOT IN (SELECT run_id FROM enrichment_runs) AND persona_id IS NOT NULL,
           'persona_without_run', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM ({_union_keyed_rows_sql("quarantined_personas", "quarantined_links", "quarantined_log")})
),
judged AS (
    SELECT c.*, CASE WHEN s.row_key IS NOT NULL
                          OR quarantine_id < max(quarantine_id) OVER (PARTITION BY c.table_name, c.row_key)
                     THEN 'superseded' WHEN reasons != [] THEN 'waiting' ELSE 'restored' END AS action
    FROM checked c LEFT JOIN stored s ON s.table_name = c.table_name AND s.row_key = c.row_key
),
in_force AS (
    SELECT member_id,
           if(count(action) > 0, max(persona_id), max(persona_id) FILTER (is_current)) AS current_persona_id
    FROM (FROM stored UNION ALL BY NAME FROM judged WHERE action = 'restored')
    WHERE persona_id IS NOT NULL GROUP BY member_id
)
SELECT table_name, quarantine_id, row_key, member_id, action, reasons, current_persona_id
FROM judged LEFT JOIN in_force USING (member_id)"""

ERASE_MEMBERS = f"""
WITH asked AS (SELECT DISTINCT {titled(null_if_missing_sql('r.member_name'))} AS member_name FROM raw_profiles r),
ids AS (SELECT member_id FROM members SEMI JOIN asked USING (member_name)),
personal AS (
    SELECT 'members' AS table_name, member_id, member_name FROM members
    UNION ALL SELECT 'member_personas', member_id, NULL FROM member_personas
    UNION ALL SELECT 'member_skills', member_id, NULL FROM member_skills
    UNION ALL SELECT 'processing_log', member_id, member_name FROM processing_log
    UNION ALL SELECT 'quarantined_personas', member_id, NULL FROM quarantined_personas
    UNION ALL SELECT 'quarantined_links', member_id, NULL FROM quarantined_links
    UNION ALL SELECT 'quarantined_log', member_id, member_name FROM quarantined_log
)
SELECT table_name, member_id, count(*) AS erased_rows FROM personal
WHERE member_id IN (FROM ids) OR member_name IN (FROM asked) GROUP BY table_name, member_id"""
