"""Reference SQL for the expected results of the queries in ``plans.skills``."""

from guildbook.plans.shared_sql import PARSED_REPLIES, PROFILES

_MEMBERS_WITH_SKILLS_COUNT = "(SELECT count(DISTINCT member_id) FROM holdings)"

TAG_SKILLS_IN_BIOS = r"""
WITH found AS MATERIALIZED (
    SELECT member_id, skill_id, skill_name, bio
    FROM (SELECT member_id, lower(bio_or_comment) AS bio FROM members) JOIN skills ON contains(bio, skill_name)
    WHERE skill_name != ''
)
SELECT member_id, skill_name,
       EXISTS (FROM member_skills l WHERE l.member_id = found.member_id AND l.skill_id = found.skill_id) AS linked
FROM found
WHERE list_bool_or([NOT regexp_matches(bio[place - 1] || bio[place + length(skill_name)], '[\pL\pN]')
                    FOR place IN range(1, length(bio) + 1) IF substr(bio, place, length(skill_name)) = skill_name])"""

TOP_SKILLS_PER_PERSONA = f"""
WITH {PROFILES},
sized AS (SELECT *, count(*) OVER (PARTITION BY persona_type) AS persona_size FROM profiles)
SELECT persona_type, skill_name, count(*) AS member_count, count(*) / persona_size AS share,
       row_number() OVER (PARTITION BY persona_type ORDER BY count(*) DESC, skill_name) AS position
FROM sized JOIN links USING (member_id, enrichment_version)
GROUP BY persona_type, persona_size, skill_name QUALIFY position <= 10"""

SKILL_SUPPLY_DEMAND = f"""
WITH {PROFILES}
SELECT skill_name, count(*) FILTER (persona_type = 'Mentor Material') AS mentors,
       count(*) FILTER (persona_type = 'Mentor Material' AND last_active_date >= DATE '2025-01-02') AS active_mentors,
       count(*) FILTER (persona_type = 'Needs Guidance') AS seekers,
       seekers / nullif(active_mentors, 0) AS seekers_per_mentor
FROM profiles JOIN holdings USING (member_id)
WHERE persona_type IN ('Mentor Material', 'Needs Guidance') GROUP BY skill_name"""

SKILL_COOCCURRENCE = f"""
WITH {PROFILES},
counted AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS holders FROM holdings)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS member_count,
       count(*) * {_MEMBERS_WITH_SKILLS_COUNT} / (a.holders * b.holders) AS lift,
       count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.member_id = b.member_id AND a.skill_name < b.skill_name
GROUP BY a.skill_name, b.skill_name, a.holders, b.holders HAVING count(*) >= 2"""

FREQUENT_SKILL_SETS = f"""
WITH RECURSIVE {PROFILES},
common AS (FROM holdings QUALIFY count(*) OVER (PARTITION BY skill_name) >= greatest(5, {_MEMBERS_WITH_SKILLS_COUNT} / 500)),
subsets(member_id, names) AS (
    SELECT member_id, [skill_name] FROM common
    UNION ALL
    SELECT member_id, list_append(names, skill_name) FROM subsets JOIN common USING (member_id)
    WHERE skill_name > names[-1] AND len(names) < 4
)
SELECT names AS skills, len(names)::INT AS set_size, count(*) AS member_count, count(*) / {_MEMBERS_WITH_SKILLS_COUNT} AS support
FROM subsets WHERE len(names) > 1 GROUP BY names HAVING count(*) >= greatest(5, {_MEMBERS_WITH_SKILLS_COUNT} / 500)"""

SKILL_SPELLING_CLUSTERS = f"""
WITH RECURSIVE {PARSED_REPLIES},
names AS (
    SELECT skill_name, count(used) AS uses
    FROM (SELECT skill_name, member_id AS used FROM skills LEFT JOIN member_skills USING (skill_id)
          UNION ALL SELECT skill_name, reply_id FROM reply_skills)
    GROUP BY skill_name
),
cuts AS (
    SELECT skill_name AS name, left(skill_name, place) AS head, substr(skill_name, place + 1 + dropped) AS tail
    FROM names, range(length(skill_name) + 1) places(place), range(2) drops(dropped) WHERE length(skill_name) >= 6
),
neighbours AS (SELECT DISTINCT a.name, b.name AS neighbour FROM cuts a JOIN cuts b USING (head, tail)),
reached(origin, name) AS (
    SELECT skill_name, skill_name FROM names
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (name)
)
SELECT origin AS skill_name, max(uses) FILTER (name = origin) AS uses,
       first(name ORDER BY uses DESC, name) AS canonical_name, count(*) AS cluster_size
FROM reached JOIN names ON names.skill_name = name GROUP BY origin"""

_CATEGORY_PROPAGATION_CTES = ", ".join(f"""
scores_{iteration + 1} AS MATERIALIZED (
    FROM scores_0
    UNION ALL
    SELECT skill_name, category, sum(score) / holders
    FROM (SELECT member_id, category, sum(score) / set_size AS score
          FROM edges JOIN scores_{iteration} USING (skill_name) GROUP BY member_id, category, set_size)
    JOIN edges USING (member_id) ANTI JOIN scores_0 USING (skill_name) GROUP BY skill_name, category, holders
)""" for iteration in range(10))

SPREAD_SKILL_CATEGORIES = f"""
WITH {PROFILES},
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY member_id) AS set_size, count(*) OVER (PARTITION BY skill_name) AS holders
    FROM holdings
),
scores_0 AS (SELECT skill_name, category, 1::DOUBLE AS score FROM skills WHERE category IS NOT NULL),
{_CATEGORY_PROPAGATION_CTES},
best AS (FROM scores_10 QUALIFY score >= max(score) OVER (PARTITION BY skill_name) * (1 - 1e-9))
SELECT skill_name, min(best.category) AS suggested_category, coalesce(max(score), 0) AS score
FROM skills s LEFT JOIN best USING (skill_name) WHERE s.category IS NULL GROUP BY skill_name"""

SUGGEST_MENTORS = f"""
WITH {PROFILES}
SELECT s.member_id AS seeker_id, m.member_id AS mentor_id, m.ranking_score,
       list_sort(list_intersect(s.skills, m.skills)) AS shared_skills,
       row_number() OVER (PARTITION BY s.member_id ORDER BY m.ranking_score DESC, m.member_id) AS position
FROM profiles s JOIN mentors m ON list_has_any(s.skills, m.skills)
WHERE s.persona_type = 'Needs Guidance' QUALIFY position <= 3"""
