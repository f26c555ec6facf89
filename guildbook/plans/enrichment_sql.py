"""Reference SQL defining the expected results of the queries in ``plans.enrichment``."""

from guildbook.plans.shared_sql import (
    ENRICHED_RECORDS,
    PARSED_REPLIES,
    SUBMITTED_RECORDS,
)

_WITH_ENRICHED = f"WITH {SUBMITTED_RECORDS}, {ENRICHED_RECORDS}"

RENDER_PROMPTS = r"""
WITH templates AS (
    SELECT *, regexp_extract_all(enrichment_prompt, '\{\{|\}\}|\{bio\}|[{}]|[^{}]+') AS tokens FROM prompt_configs
)
SELECT member_id, prompt_version, system_context AS system_message,
       array_to_string(list_transform(tokens, lambda token:
           CASE token WHEN '{{' THEN '{' WHEN '}}' THEN '}' WHEN '{bio}' THEN bio_or_comment ELSE token END
       ), '') AS user_message
FROM members, templates WHERE NOT list_has_any(tokens, ['{', '}'])"""

EXTRACT_JSON_BLOCKS = f"WITH {PARSED_REPLIES} SELECT reply_id, fence_kind, json_text FROM blocks WHERE answered"

PARSE_REPLIES = f"""
WITH {PARSED_REPLIES} SELECT reply_id, outcome, persona, skills, confidence_score, reasoning FROM parsed"""

SCALE_CONFIDENCE = f"""
WITH {PARSED_REPLIES} SELECT reply_id, given_score, confidence_score FROM parsed WHERE outcome = 'ok'"""

NORMALIZE_SKILLS = (
    f"WITH {PARSED_REPLIES} SELECT reply_id, skill_name, mentions FROM reply_skills"
)

REPLY_FAILURE_REPORT = f"""
WITH {PARSED_REPLIES}
SELECT model_name, attempt, outcome, count(*) AS calls,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, attempt) AS share,
       count(*) FILTER (http_status = 429) AS rate_limited, avg(latency_ms) AS mean_latency_ms
FROM parsed GROUP BY model_name, attempt, outcome"""

MODELS_BY_PROVIDER = """
SELECT if(model_name LIKE '%/%', split_part(model_name, '/', 1), 'unknown') AS provider, model_name, count(*) AS calls,
       count(reply_text) FILTER (http_status = 200) AS answered, max(called_at) AS last_called_at
FROM (SELECT DISTINCT * FROM model_replies) GROUP BY model_name"""

ENRICH_WITH_RETRY = f"{_WITH_ENRICHED} SELECT record_id, attempts, outcome, persona, confidence_score, skills FROM enriched"

ENRICH_FALLBACK = f"""{_WITH_ENRICHED}
SELECT record_id, outcome, persona, confidence_score, reasoning, raw_response
FROM enriched WHERE outcome NOT IN ('ok', 'unstorable')"""

OUTCOME_COUNTS = f"""{_WITH_ENRICHED}
SELECT 'ingestion' AS processing_stage, count(*) - count(error) AS succeeded, count(error) AS failed, count(*) AS total
FROM validated
UNION ALL
SELECT 'enrichment', count(persona), count(*) - count(persona), count(*) FROM enriched"""

ENRICH_BATCH_PACED = f"""{_WITH_ENRICHED}
SELECT record_id, member_name, skills, persona, confidence_score, reasoning, raw_response
FROM enriched WHERE outcome != 'unstorable'"""

JOURNAL_MODEL_CALLS = f"""{_WITH_ENRICHED}
SELECT record_id, tries.attempt::INT AS attempt, f.reply_id, f.http_status,
       CASE WHEN f.reply_id IS NULL THEN 'not_recorded' WHEN f.http_status IS NULL THEN 'timeout'
            WHEN f.http_status = 429 THEN 'rate_limited' WHEN f.http_status != 200 THEN 'http_error'
            WHEN f.reply_text IS NULL THEN 'no_content' ELSE f.outcome END AS cause,
       CASE cause WHEN 'ok' THEN NULL
                  WHEN 'not_recorded' THEN 'no such call was recorded'
                  WHEN 'timeout' THEN 'the model did not answer'
                  WHEN 'invalid_json' THEN 'the reply is not valid JSON'
                  WHEN 'bad_shape' THEN 'the reply is not an object with a numeric confidence_score'
                  WHEN 'unstorable' THEN concat_ws(' and ',
                      if(m.p.kind != 'VARCHAR', 'persona is not a string', NULL),
                      if(m.s.kind != 'ARRAY' OR list_bool_or([t != 'VARCHAR' FOR t IN json_type(m.s.value, '$[*]')]),
                         'skills is not a list of strings', NULL))
                  ELSE 'no usable reply, HTTP status ' || f.http_status END AS error_message,
       tries.attempt = attempts AS is_last,
       if(cause = 'rate_limited', 2, 0) + if(is_last, 0, 1) AS wait_seconds
FROM enriched JOIN range(1, 4) tries(attempt) ON tries.attempt <= attempts
LEFT JOIN first_replies f ON f.bio_text = bio_or_comment AND f.attempt = tries.attempt
LEFT JOIN reply_members m ON m.reply_id = f.reply_id"""

MODEL_AGREEMENT = f"""
WITH {PARSED_REPLIES},
answers AS (
    SELECT model_name, bio_text, persona, confidence_score,
           (SELECT coalesce(list(skill_name), []) FROM reply_skills s WHERE s.reply_id = parsed.reply_id) AS names
    FROM parsed WHERE outcome = 'ok' QUALIFY row_number() OVER (PARTITION BY model_name, bio_text ORDER BY reply_id) = 1
),
pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.persona AS persona_a, b.persona AS persona_b,
           coalesce(len(list_intersect(a.names, b.names)) / nullif(list_unique(a.names || b.names), 0), 1) AS overlap,
           abs(a.confidence_score - b.confidence_score) AS gap
    FROM answers a JOIN answers b ON a.bio_text = b.bio_text AND a.model_name < b.model_name
),
by_chance AS (
    SELECT model_a, model_b, sum(a.bios * b.bios) AS products
    FROM (SELECT model_a, model_b, persona_a AS persona, count(*) AS bios FROM pairs GROUP BY ALL) a
    JOIN (SELECT model_a, model_b, persona_b AS persona, count(*) AS bios FROM pairs GROUP BY ALL) b
    USING (model_a, model_b, persona) GROUP BY ALL
)
SELECT model_a, model_b, count(*) AS bios, count(*) FILTER (persona_a = persona_b) AS same_persona,
       (bios * same_persona - coalesce(products, 0)) / nullif(bios * bios - coalesce(products, 0), 0) AS kappa,
       avg(overlap) AS skill_overlap, avg(gap) AS confidence_gap
FROM pairs LEFT JOIN by_chance USING (model_a, model_b) GROUP BY model_a, model_b, products"""
