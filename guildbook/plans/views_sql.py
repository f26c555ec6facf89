"""Reference SQL for the expected results of the queries in ``plans.views``."""

from guildbook.plans.shared_sql import PROFILE_COLUMNS, PROFILES

CURRENT_PERSONAS = f"""
WITH {PROFILES}
SELECT member_id, persona_id, persona_type, confidence_score, reasoning, enrichment_version, created_at AS classified_at
FROM current_personas"""

JOIN_MEMBER_PERSONA = f"WITH {PROFILES} SELECT {PROFILE_COLUMNS} FROM profiles WHERE persona_type IS NOT NULL"

PERSONA_CONFIDENCE_FILTER = f"WITH {PROFILES} SELECT {PROFILE_COLUMNS} FROM mentors WHERE confidence_score >= 0.7"

LOCATION_FILTER = """
SELECT member_id, member_name, bio_or_comment FROM members
WHERE bio_or_comment ILIKE '%port%chapter%' OR member_name ILIKE '%port%chapter%'"""

RECENCY_FILTER = "SELECT member_id, last_active_date FROM members WHERE last_active_date >= DATE '2025-07-01' - 90"

RECENCY_FILTER_INSTANT = """
SELECT member_id, last_active_date FROM members
WHERE last_active_date::TIMESTAMP >= TIMESTAMP '2025-07-01 12:00:00' - INTERVAL 90 DAY"""

DAYS_SINCE_ACTIVE = (
    f"WITH {PROFILES} SELECT member_id, days_since_active, whole_days FROM profiles"
)

MEMBER_SKILL_SET = f"WITH {PROFILES} SELECT member_id, skills FROM profiles"

MEMBER_SKILL_TEXT = (
    f"WITH {PROFILES} SELECT member_id, skill_text AS skills, skill_count FROM profiles"
)

LEFT_JOIN_MEMBER_SKILLS = f"""
WITH {PROFILES} SELECT member_id, skill_name FROM members LEFT JOIN holdings USING (member_id)"""

JOIN_MATCHING_SKILLS = f"""
WITH {PROFILES} SELECT member_id, skill_name, enrichment_version FROM links WHERE skill_name IN ('python', 'sql')"""

REQUIRED_SKILLS_EXACT = (
    f"{MEMBER_SKILL_SET} WHERE list_has_all(skills, ['python', 'mentoring'])"
)

REQUIRED_SKILLS_SUBSTRING = f"{MEMBER_SKILL_TEXT} WHERE skill_text ILIKE '%python%' AND skill_text ILIKE '%mentor%'"

RANKING_SCORE = f"""
WITH {PROFILES} SELECT member_id, persona_type, ranking_score FROM profiles WHERE persona_type IS NOT NULL"""
