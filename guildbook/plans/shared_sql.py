"""Shared DuckDB CTEs used to build the expected results of the predefined queries.

This SQL is a simple reference implementation for the tests to compare against. It is never run on Spark.
"""

from guildbook.functions.text import MISSING_TOKENS

REFERENCE_TIME_SQL = "TIMESTAMPTZ '2025-07-01 12:00:00+00'"
KNOWN_PERSONAS_SQL = "('Mentor Material', 'Needs Guidance', 'Passive', 'Active Learner', 'Expert Contributor')"
WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x{85}]"
DATE_PATTERNS = (
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d\d?/\d\d?/\d\d", "%d/%m/%y"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    (r"\d{4}\.\d\d?\.\d\d?", "%Y.%m.%d"),
    (r"[A-Za-z]{3} \d\d? \d{4}", "%b %d %Y"),
    (r"\d\d?-\d\d?-\d\d", "%d-%m-%y"),
)


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace_sql(expr: str) -> str:
    """Return SQL that trims a string and collapses consecutive whitespace into a single space."""
    return f"regexp_replace({trim_sql(expr)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"(CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END)"


def titled(expr: str) -> str:
    """Return SQL that normalizes whitespace in a name and converts it to title case."""
    tokens = rf"regexp_extract_all({normalize_whitespace_sql(expr)}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|.')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def dated(expr: str) -> str:
    """Return SQL that parses a date string using ``DATE_PATTERNS``, yielding null if it is invalid."""
    text = normalize_whitespace_sql(expr)
    when_clauses = " ".join(
        f"WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '{fmt}')"
        for pattern, fmt in DATE_PATTERNS
    )
    return (
        f"CAST(CASE WHEN contains({text}, '0000') THEN NULL {when_clauses} END AS DATE)"
    )


def validation_error_sql(table_alias: str) -> str:
    """Return SQL for a row's validation error message, which is null for valid rows."""
    return f"""CASE WHEN {null_if_missing_sql(table_alias + '.member_name')} IS NULL THEN 'Missing member name'
                    WHEN {null_if_missing_sql(table_alias + '.bio_or_comment')} IS NULL THEN 'Missing bio/comment' END"""


SUBMITTED_RECORDS = f"""
validated AS (SELECT *, {validation_error_sql('raw_profiles')} AS error FROM raw_profiles),
records AS (
    SELECT record_id, upload_id, {titled('v.member_name')} AS member_name,
           {trim_sql('v.bio_or_comment')} AS bio_or_comment, {dated('v.last_active_date')} AS last_active_date,
           coalesce({null_if_missing_sql('v.last_active_date')}, 'nan') AS raw_date
    FROM validated v WHERE error IS NULL
)"""

CSV_ROWS = rf"""
file_texts AS (
    SELECT file_id, regexp_replace(csv_text, '^\x{{FEFF}}', '') || chr(13) || chr(10) AS text FROM csv_uploads
),
file_tokens AS (
    SELECT file_id, text,
           regexp_extract_all(text, '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]') AS tokens
    FROM file_texts
),
tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM file_tokens WHERE array_to_string(tokens, '') = text
),
fields AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (ends_with(token, chr(10)))
               OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
),
lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 2 AS row_index,
           list(replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"', '') ORDER BY place) AS cells
    FROM fields GROUP BY file_id, line HAVING count(*) > 1 OR max(field) != ''
),
headers AS (
    SELECT file_id, list_transform(cells, lambda name: lower({trim_sql('name')})) AS header
    FROM lines WHERE row_index = -1
),
csv_rows AS (
    SELECT file_id, row_index,
           {null_if_missing_sql("cells[list_position(header, 'member_name')]")} AS member_name,
           {null_if_missing_sql("cells[list_position(header, 'bio_or_comment')]")} AS bio_or_comment,
           {null_if_missing_sql("cells[list_position(header, 'last_active_date')]")} AS last_active_date,
           len(cells) > len(header) AS too_long, list_contains(header, 'last_active_date') AS has_date
    FROM lines JOIN headers USING (file_id) WHERE row_index >= 0
)"""

UPLOADED_RECORDS = f"""{CSV_ROWS},
records AS (
    SELECT row_number() OVER (ORDER BY file_id, row_index) AS record_id, file_id, row_index,
           {titled('r.member_name')} AS member_name, {trim_sql('r.bio_or_comment')} AS bio_or_comment,
           {dated('r.last_active_date')} AS last_active_date,
           CASE WHEN has_date THEN coalesce(r.last_active_date, 'nan') ELSE '' END AS raw_date
    FROM csv_rows r WHERE NOT too_long AND {validation_error_sql('r')} IS NULL
)"""

_JSON_BLOCK_EXPR = """CASE fence_kind WHEN 'json' THEN regexp_extract(reply_text, '(?s)```json(.*?)(```|$)', 1)
                            WHEN 'plain' THEN regexp_extract(reply_text, '(?s)```(.*?)(```|$)', 1)
                            ELSE reply_text END"""
_LAST_JSON_FIELD_EXPRS = ", ".join(
    f"arg_max(struct_pack(kind := e.type, value := e.value), e.id) FILTER (e.key = '{field}') AS {field[0]}"
    for field in ("persona", "skills", "confidence_score", "reasoning")
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject them with a regex.
PARSED_REPLIES = rf"""
calls AS (
    SELECT DISTINCT *, coalesce(http_status = 200 AND reply_text IS NOT NULL, false) AS answered,
           CASE WHEN contains(reply_text, '```json') THEN 'json'
                WHEN contains(reply_text, '```') THEN 'plain' ELSE 'none' END AS fence_kind
    FROM model_replies
),
blocks AS (SELECT *, {trim_sql(_JSON_BLOCK_EXPR)} AS json_text FROM calls),
reply_documents AS (
    SELECT *, CASE WHEN json_valid(json_text) AND NOT regexp_matches(
                            regexp_replace(json_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
                   THEN json_text END::JSON AS document
    FROM blocks
),
reply_members AS (
    SELECT reply_id, {_LAST_JSON_FIELD_EXPRS}
    FROM reply_documents, json_each(document) e GROUP BY reply_id
),
classified AS (
    SELECT *, CASE
        WHEN NOT answered THEN 'call_failed'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN json_type(document) != 'OBJECT' THEN 'bad_shape'
        WHEN c.kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND NOT (c.kind = 'VARCHAR' AND regexp_full_match(
             {trim_sql("c.value ->> '$'")}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'bad_shape'
        WHEN p.kind != 'VARCHAR' OR s.kind != 'ARRAY'
             OR len(list_filter(json_type(s.value, '$[*]'), lambda kind: kind != 'VARCHAR')) > 0 THEN 'unstorable'
        ELSE 'ok' END AS outcome
    FROM reply_documents LEFT JOIN reply_members USING (reply_id)
),
parsed AS (
    SELECT * EXCLUDE (p, s, c, r),
           CASE WHEN outcome = 'ok' THEN coalesce(p.value ->> '$', 'Unknown') END AS persona,
           CASE WHEN outcome = 'ok' THEN coalesce(s.value ->> '$[*]', []) END AS skills,
           CASE WHEN outcome = 'ok' THEN coalesce({trim_sql("c.value ->> '$'")}::DOUBLE, 0) END AS given_score,
           CASE WHEN outcome = 'ok' THEN least(1, greatest(0, given_score / 100)) END AS confidence_score,
           CASE WHEN outcome != 'ok' THEN NULL WHEN r IS NULL THEN ''
                WHEN r.kind = 'VARCHAR' THEN r.value ->> '$' END AS reasoning
    FROM classified
),
reply_skills AS (
    SELECT reply_id, model_name, lower({trim_sql('skill')}) AS skill_name, count(*) AS mentions
    FROM (SELECT reply_id, model_name, unnest(skills) AS skill FROM parsed)
    WHERE skill_name != '' GROUP BY ALL
)"""

# Requires a preceding CTE named records, with record_id and bio_or_comment columns.
ENRICHED_RECORDS = f"""{PARSED_REPLIES},
first_replies AS (FROM parsed QUALIFY row_number() OVER (PARTITION BY bio_text, attempt ORDER BY reply_id) = 1),
last_tries AS (
    SELECT record_id, tries.attempt::INT AS attempts, coalesce(f.outcome, 'call_failed') AS outcome,
           f.persona, f.confidence_score, f.skills, f.reasoning, f.reply_text, f.http_status, f.reply_id
    FROM records CROSS JOIN range(1, 4) tries(attempt)
    LEFT JOIN first_replies f ON f.bio_text = records.bio_or_comment AND f.attempt = tries.attempt
    WHERE f.outcome IN ('ok', 'unstorable') OR tries.attempt = 3
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY tries.attempt) = 1
),
enriched AS (
    SELECT records.*, attempts, outcome,
           CASE WHEN outcome IN ('ok', 'unstorable') THEN t.persona
                WHEN outcome = 'invalid_json' THEN 'Unknown' ELSE 'Error' END AS persona,
           CASE WHEN outcome IN ('ok', 'unstorable') THEN t.confidence_score ELSE 0 END AS confidence_score,
           CASE WHEN outcome IN ('ok', 'unstorable') THEN t.skills ELSE [] END AS skills,
           CASE outcome
               WHEN 'invalid_json' THEN 'Failed to parse AI response'
               WHEN 'bad_shape' THEN 'Error: the reply is not an object with a numeric confidence_score'
               WHEN 'call_failed' THEN 'Error: ' || coalesce(
                   'no usable reply, HTTP status ' || http_status,
                   if(reply_id IS NULL, 'no such call was recorded', 'the model did not answer'))
               ELSE t.reasoning END AS reasoning,
           CASE WHEN outcome IN ('bad_shape', 'call_failed') THEN '' ELSE {trim_sql('reply_text')} END AS raw_response
    FROM records JOIN last_tries t USING (record_id)
),
record_skills AS (
    SELECT *, lower({trim_sql('skill')}) AS skill_name
    FROM (SELECT *, unnest(skills) AS skill FROM enriched) WHERE skill_name != ''
)"""


def score(days: str, skill_count: str) -> str:
    """Return SQL for the ranking score: confidence weighted by recency and skill count."""
    recency = f"CASE WHEN {days} IS NULL THEN 0.5::DOUBLE ELSE greatest(0.1::DOUBLE, 1 - {days} / 365::DOUBLE) END"
    return f"confidence_score * {recency} * least(1::DOUBLE, 0.5::DOUBLE + 0.1::DOUBLE * {skill_count})"


PROFILES = f"""
current_personas AS (
    FROM member_personas WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY persona_id DESC) = 1
),
links AS (SELECT l.*, skill_name FROM member_skills l JOIN skills USING (skill_id)),
holdings AS (SELECT DISTINCT member_id, skill_name FROM links SEMI JOIN members USING (member_id)),
skill_lists AS (
    SELECT member_id, list_sort(list(DISTINCT skill_name)) AS skill_list, count(*) AS link_count,
           string_agg(skill_name, ', ' ORDER BY skill_name) AS link_text
    FROM links GROUP BY member_id
),
profiles AS (
    SELECT member_id, member_name, bio_or_comment, last_active_date, persona_type, confidence_score, reasoning,
           coalesce(skill_list, []) AS skills, DATE '2025-07-01' - last_active_date AS whole_days,
           whole_days + 0.5::DOUBLE AS days_since_active,
           {score('days_since_active', 'coalesce(len(skill_list), 0)')} AS ranking_score,
           coalesce(link_text, '') AS skill_text, coalesce(link_count, 0) AS skill_count,
           enrichment_version, updated_at, p.created_at AS classified_at
    FROM members LEFT JOIN current_personas p USING (member_id) LEFT JOIN skill_lists USING (member_id)
),
mentors AS (FROM profiles WHERE persona_type = 'Mentor Material')"""

PROFILE_COLUMNS = "member_id, member_name, bio_or_comment, last_active_date, persona_type, confidence_score"
