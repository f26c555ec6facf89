"""Reference SQL for the expected results of the queries in ``plans.search``."""

from guildbook.plans.shared_sql import (
    PROFILE_COLUMNS,
    PROFILES,
    null_if_missing_sql,
    score,
    titled,
)
from guildbook.plans.writes_sql import UPSERT_MEMBERS

_RANKING = f"""
WITH {PROFILES}
SELECT {PROFILE_COLUMNS}, reasoning, skills, days_since_active, ranking_score,
       row_number() OVER (ORDER BY ranking_score DESC, member_id) AS position
FROM mentors"""

_DASHBOARD = f"""
WITH {PROFILES},
board AS (
    SELECT member_id, member_name, confidence_score, {score('whole_days', 'skill_count')} AS ranking_score,
           strftime(last_active_date, '%Y-%m-%d') AS last_active_date, skill_text AS skills
    FROM mentors WHERE confidence_score >= 0.6
)
SELECT *, row_number() OVER (ORDER BY ranking_score DESC, member_id) AS position FROM board"""

FIND_MENTORS = f"{_RANKING} WHERE confidence_score >= 0.7 AND list_has_all(skills, ['python', 'mentoring'])"

RANK_ALL_MENTORS = f"{_RANKING} WHERE confidence_score >= 0"

FIND_MENTORS_BY_LOCATION = f"""{_RANKING}
WHERE (bio_or_comment ILIKE '%velmora%' OR member_name ILIKE '%velmora%') AND last_active_date >= DATE '2025-01-02'"""

SAVED_SEARCH_RESULTS = f"""
WITH {PROFILES}
SELECT search_id, member_id, ranking_score,
       row_number() OVER (PARTITION BY search_id ORDER BY ranking_score DESC, member_id) AS position
FROM saved_searches, mentors
WHERE confidence_score >= coalesce(min_confidence, 0)
  AND (location_text IS NULL OR lower(bio_or_comment) LIKE '%' || lower(location_text) || '%'
                             OR lower(member_name) LIKE '%' || lower(location_text) || '%')
  AND (coalesce(recency_days, 0) = 0 OR whole_days <= recency_days)
  AND list_has_all(skills, list_transform(coalesce(required_skills, []), lambda name: lower(name)))"""

DASHBOARD_REFRESH = _DASHBOARD

MENTOR_LEADERBOARD = f"""{_DASHBOARD}
WHERE last_active_date >= '2025-01-03' AND skills ILIKE '%python%' AND skills ILIKE '%mentor%'"""

DASHBOARD_FILTER_COUNTS = f"""
WITH {PROFILES}
SELECT min_percent::INT AS min_percent, coalesce(days::VARCHAR, 'any') AS active_within,
       (SELECT count(*) FROM mentors
        WHERE confidence_score >= min_percent / 100 AND (days IS NULL OR days_since_active <= days)) AS mentors
FROM range(0, 101, 5) stops(min_percent), (VALUES (NULL), (30), (60), (90), (180)) periods(days)"""

MEMBERS_BY_PERSONA = f"""
WITH {PROFILES}
SELECT {PROFILE_COLUMNS}, reasoning, skills, row_number() OVER (ORDER BY confidence_score DESC, member_id) AS position
FROM profiles WHERE persona_type = 'Expert Contributor' QUALIFY position <= 10"""

MEMBERS_WITH_ALL_SKILLS = f"""
WITH {PROFILES}
SELECT {PROFILE_COLUMNS}, ['python', 'sql'] AS skills,
       row_number() OVER (ORDER BY confidence_score DESC, member_id) AS position
FROM profiles p WHERE persona_type IS NOT NULL AND list_has_all(p.skills, ['python', 'sql'])"""

MEMBERS_WITH_ANY_SKILL = f"""
WITH {PROFILES},
matches AS (
    SELECT {PROFILE_COLUMNS},
           list_filter(skills, lambda name: name IN ('derivatives', 'options', 'machine learning')) AS skills
    FROM profiles WHERE persona_type IS NOT NULL
)
SELECT *, len(skills) AS matching_skills,
       row_number() OVER (ORDER BY len(skills) DESC, confidence_score DESC, member_id) AS position
FROM matches WHERE len(skills) > 0"""

REVIEW_QUEUE = f"""
WITH {PROFILES}
SELECT member_id, member_name, bio_or_comment, persona_type, confidence_score, reasoning,
       row_number() OVER (ORDER BY confidence_score, member_id) AS position
FROM profiles WHERE confidence_score < 0.5"""

EXPORT_PROFILES_JSON = (
    f"WITH {PROFILES} SELECT {PROFILE_COLUMNS}, reasoning, skills FROM profiles"
)

# Requires a preceding CTE named found, with member_name, member_id and last_active_date columns.
_HISTORIES = """
versions AS (
    SELECT member_id, enrichment_version, list_sort(list(DISTINCT skill_name)) AS names
    FROM member_skills JOIN skills USING (skill_id) GROUP BY ALL
)
SELECT member_name, count(persona_id) OVER (PARTITION BY member_name ORDER BY persona_id) AS seq, member_id,
       last_active_date, persona_id, persona_type, confidence_score, reasoning, enrichment_version,
       coalesce(persona_id = max(persona_id) FILTER (is_current) OVER (PARTITION BY member_name), false) AS in_force,
       model_name, prompt_version, coalesce(names, []) AS skills
FROM found LEFT JOIN member_personas USING (member_id) LEFT JOIN enrichment_runs ON run_id = enrichment_version
LEFT JOIN versions USING (member_id, enrichment_version)"""

_FIRST_OF_A_NAME = (
    "QUALIFY row_number() OVER (PARTITION BY member_name ORDER BY member_id) = 1"
)

LOOK_UP_MEMBER_HISTORY = f"""
WITH asked AS (SELECT DISTINCT {titled(null_if_missing_sql('r.member_name'))} AS member_name FROM raw_profiles r),
found AS (FROM asked LEFT JOIN members USING (member_name) WHERE member_name IS NOT NULL {_FIRST_OF_A_NAME}),
{_HISTORIES}"""

LOOK_UP_BY_ACTIVITY = f"""
WITH found AS (FROM members WHERE last_active_date BETWEEN '2025-06-01' AND '2025-06-07' {_FIRST_OF_A_NAME}),
{_HISTORIES}"""

RANK_MENTORS_FROM_BUCKETS = RANK_ALL_MENTORS

FIND_PLACE_BY_TRIGRAMS = f"""
SELECT member_id, member_name, bio_or_comment FROM ({UPSERT_MEMBERS})
WHERE bio_or_comment ILIKE '%port%chapter%' OR member_name ILIKE '%port%chapter%'"""
