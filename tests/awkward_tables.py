"""Small edge-case tables with ties, boundary values, orphaned rows, nulls and one skewed key.

All data is synthetic, including the names, model replies and malformed files.
"""

import csv
import io
import json
import random
from datetime import date, timedelta
from pathlib import Path

from guildbook import vocabulary
from tests.support import at, write_tables

SKEWED_MEMBER_ID = 10
PLAIN_SKILLS = [
    "python",
    "mentoring",
    "sql",
    "options",
    "derivatives",
    "machine learning",
    "r",
    "c++",
    "c",
    ".net",
]
EDGE_CASE_SKILLS = [
    "pythons",
    "pithons",
    "pithon",
    "applied python",
    "risk, controls",
    "naïve bayes",
    "naive bayes",
    "𝒳-ray",
]
SKILL_NAMES = [*PLAIN_SKILLS, *EDGE_CASE_SKILLS, "unused"]
PERSONAS = [
    *vocabulary.KNOWN_PERSONAS,
    *[vocabulary.MENTOR] * 6,
    *[vocabulary.SEEKER] * 3,
    "Unknown",
    "Error",
    "",
    "Passive ",
]
CONFIDENCES = [0.0, 0.35, 0.49, 0.5, 0.55, 0.6, 0.7, 0.7, 0.85, 0.85, 1.0]
LAST_ACTIVE_DATES = [
    None,
    "1969-12-31",
    "2023-06-30",
    "2023-07-01",
    "2025-01-01",
    "2025-01-02",
    "2025-01-03",
    "2025-04-02",
    "2025-06-01",
    "2025-06-02",
    "2025-07-01",
    "2026-07-01",
]
BIOS = [
    "Python and SQL in Velmora.",
    "C++, c#, .net and R;\nof the VELMORA club",
    "applied python/machine  learning, c+++",
    "Port Quillen\nchapter. 100% {bio} d:\\study $1",
    'She said "risk, controls" 📈𝒳-ray📈',
    "Naïve Bayes, python3, épython, asp.net",
    "",
]
RAW_NAMES = [
    "Guest Account",
    " guest\taccount",
    "GUEST\u00a0ACCOUNT",
    "guest account ",
    "o'neil",
    "O'NEIL",
    "mary-jane a_b2c",
    "élodie ИВАНОВА",
    "アキ 太郎",
    "member 15",
    "Member 20",
    " ",
    "N/A",
    " NA",
    "",
    None,
]
RAW_DATES = [
    "2025-06-01",
    " 2025-6-2\u3000",
    "03/04/25",
    "03/04/2025",
    "1/1/69",
    "2025/02/30",
    "29-02-2024",
    "2024.2.14",
    "jAN  7 2024",
    "January 7 2024",
    "15-02-68",
    "0000-01-01",
    "2025-06-01 10:00",
    " ",
    "null",
    "",
    None,
]
EDGE_CASE_REPLIES = [
    "{}",
    "[]",
    "null",
    "",
    "no JSON here",
    '{"persona": "Passive",}',
    "{'persona': 'Passive'}",
    "{} trailing",
    "```JSON\n{}\n```",
    '```\nfirst\n``` then ```json\n{"persona": "Mentor"}',
    '{"confidence_score": null}',
    '{"confidence_score": "85.5", "reasoning": 7}',
    '{"confidence_score": "high"}',
    '{"confidence_score": true}',
    '{"persona": null}',
    '{"skills": "python"}',
    '{"skills": ["a", null]}',
    '{"skills": [1]}',
    '{"persona": 1, "persona": "Passive", "Persona": "x", "confidence_score": 1e2}',
]
MALFORMED_CSV_FILES = [
    None,
    "",
    "\ufeff\r\n\n",
    "member_name,bio_or_comment",
    "member_name;bio_or_comment\nAnn;text\n",
    'member_name,bio_or_comment\nAnn,fine\nBob,"cut off',
    '\ufeff" Member_Name ",BIO_OR_COMMENT,member_name\n\n'
    'Ann,5" nail\\,other\n""\n"B"ob,"a""b"\r\nCy,x,y,\nDi,a\rb\n \n',
]
UNPARSED_DATES = [
    "nan",
    "03/04/2025",
    " 12/25/24",
    "2023-02-29",
    " ",
    "dEc  5, 2024",
    "1.2.0000",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all edge-case tables. The rows are deterministic for a given seed."""
    rng = random.Random(seed)
    tables = _generate_stored_tables(rng) | _generate_input_tables(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(
        output_dir, **tables, **_generate_quarantine_tables(rng, tables)
    )


def _random_timestamp(rng: random.Random):
    """Sample from a small set of timestamps that covers exact minute and hour gaps and month boundaries."""
    day = at(rng.choice(["2024-10-15", "2025-01-01", "2025-01-01", "2025-03-01"]))
    return day + timedelta(
        seconds=rng.choice([-3600, -60, -1e-6, 0, 0, 60, 120.000001, 3600, 3600.000001])
    )


def _random_bio(rng: random.Random) -> str:
    return f"{rng.choice(BIOS)} {rng.choice(['', 'One.', 'Two.', 'Three.', 'Four.', 'Five.', 'Six.'])}".strip()


def _generate_stored_tables(rng: random.Random) -> dict[str, list]:
    names = [
        "O'Neil",
        "Guest Account",
        "Neil O",
        "Ö-Néil",
        "",
        "?!",
        *(f"Member {i}" for i in range(84)),
    ]
    member_ids = [5 * (i + 1) + (i > 9) * (i % 3) for i in range(len(names))]
    versions = [3, 4, 7, 9, 12, 13, 20, 21]

    def random_member_id() -> int:
        return (
            SKEWED_MEMBER_ID
            if rng.random() < 1 / 3
            else rng.choice([*member_ids, 7, max(member_ids) + 1])
        )

    def random_date():
        iso_date = rng.choice(LAST_ACTIVE_DATES)
        return iso_date and date.fromisoformat(iso_date)

    skill_ids = [
        *[1, 2] * 8,
        *[3] * 3,
        *range(1, len(SKILL_NAMES)),
        len(SKILL_NAMES) + 1,
    ]
    member_skill_keys = sorted(
        {
            (random_member_id(), rng.choice(skill_ids), rng.choice([*versions, 22]))
            for _ in range(650)
        }
    )
    statuses = [
        "completed",
        "in_progress",
        "completed",
        "in_progress",
        None,
        "in_progress",
        "completed",
        "completed",
    ]
    return {
        "members": [
            (
                member_id,
                name,
                _random_bio(rng),
                random_date(),
                rng.choice([UNPARSED_DATES[member_id % 7], None]),
                _random_timestamp(rng),
                _random_timestamp(rng),
            )
            for member_id, name in zip(member_ids, names)
        ],
        "skills": [
            (
                skill_id,
                name,
                {3: "data", 4: "markets", 5: "markets", 8: "Code"}.get(skill_id),
                _random_timestamp(rng),
            )
            for skill_id, name in enumerate(SKILL_NAMES, start=1)
        ],
        "member_skills": [
            (*key, rng.choice([None, 0.5]), _random_timestamp(rng))
            for key in member_skill_keys
        ],
        "member_personas": [
            (
                persona_id,
                random_member_id(),
                rng.choice(PERSONAS),
                rng.choice(CONFIDENCES),
                rng.choice([None, "", "why\n"]),
                rng.choice([*versions, 5]),
                rng.choice([True, True, False, None]),
                _random_timestamp(rng),
            )
            for persona_id in range(-30, 1200, 3)
        ],
        "enrichment_runs": [
            (
                run_id,
                _random_timestamp(rng),
                rng.choice(["m", None]),
                rng.choice(["v1.0", None] if run_id % 4 else ["v2.0"] * 2),
                rng.choice([0, None]),
                status,
                None,
            )
            for run_id, status in zip(versions, statuses)
        ],
        "processing_log": [
            (
                log_id,
                random_member_id() if rng.random() < 0.95 else None,
                rng.choice(["Guest Account", None]),
                rng.choice(["ingestion", "enrichment"]),
                rng.choice(["success", "success", "error", "error", "skipped"]),
                rng.choice([None, "boom"]),
                _random_timestamp(rng),
            )
            for log_id in range(1, 1000, 2)
        ],
    }


def _generate_quarantine_tables(
    rng: random.Random, tables: dict[str, list]
) -> dict[str, list]:
    """Sample stored rows into quarantine tables, with a mix of original, shifted and duplicate keys."""

    def sample_quarantined_rows(rows: list[tuple]) -> list[tuple]:
        shifted_rows = [
            (key + rng.choice([0, 1, 5, 5001]), *rest)
            for key, *rest in rng.choices(rows[:60], k=120)
        ]
        return [
            (i, *row, rng.choice([None, ["outdated"]]), _random_timestamp(rng))
            for i, row in enumerate(shifted_rows)
        ]

    source_tables = {
        "personas": "member_personas",
        "links": "member_skills",
        "log": "processing_log",
    }
    return {
        f"quarantined_{name}": sample_quarantined_rows(tables[table])
        for name, table in source_tables.items()
    }


def _generate_input_tables(rng: random.Random) -> dict[str, list]:
    def random_profile() -> tuple:
        bio = rng.choice(
            [BIOS[0]] * 3
            + [
                _random_bio(rng),
                _random_bio(rng),
                _random_bio(rng),
                f"\u2003{_random_bio(rng)}\n",
                "NULL",
                None,
            ]
        )
        return rng.choice(RAW_NAMES), bio, rng.choice(RAW_DATES)

    def random_csv(num_rows: int, num_columns: int) -> str:
        buffer = io.StringIO()
        rows = [
            ("Member_Name", " bio_or_comment", "last_active_date"),
            *(random_profile() for _ in range(num_rows)),
        ]
        csv.writer(buffer).writerows(row[:num_columns] for row in rows)
        return buffer.getvalue()

    def random_reply() -> str:
        if rng.random() < 0.5:
            return rng.choice(EDGE_CASE_REPLIES)
        payload = {
            "skills": rng.choices(
                [
                    " Python",
                    "python",
                    "SQL\u00a0",
                    "",
                    " ",
                    "Brand New",
                    "ÉTUDE",
                    "a, b",
                ],
                k=3,
            ),
            "persona": rng.choice(PERSONAS),
            "confidence_score": rng.choice([-5, 0.85, 50, 85, 150]),
            "reasoning": "because",
        }
        return rng.choice(
            ["{}", " {}\n", "Look:\n```json\n{}\n```\nDone", "```{}```"]
        ).format(json.dumps(payload))

    replies = [
        (
            reply_id,
            _random_bio(rng),
            rng.randint(1, 3),
            rng.choice(["small", "large"]),
            rng.choice([*[200] * 8, 429, 429, 500, None]),
            random_reply() if rng.random() < 0.95 else None,
            rng.choice([None, 10, 25]),
            _random_timestamp(rng),
        )
        for reply_id in range(350)
    ]
    csv_texts = [
        random_csv(60, 3),
        random_csv(8, 2),
        *[random_csv(12, 3)] * 2,
        *MALFORMED_CSV_FILES,
    ]
    return {
        "csv_uploads": [
            (10 * i, "same.csv", _random_timestamp(rng), text)
            for i, text in enumerate(csv_texts)
        ],
        "raw_profiles": [
            (record_id, rng.choice([1, 1, 4, 6, 9]), *random_profile(), None)
            for record_id in range(-10, 500, 2)
        ]
        + [(999, 5, None, None, None, None)],
        "model_replies": replies + rng.choices(replies, k=60),
        "prompt_configs": [
            ("v1.0", "Be {brief}.", "{bio}"),
            ("v2.0", None, "{{{bio}}} and {{bio}} and {bio}{bio} 100% \\1 $1 }}"),
            ("no placeholder", "", "plain"),
            ("empty", "", ""),
            ("stray", "", "{bio} }"),
            ("other name", "", "{name}"),
            ("null", "", None),
        ],
        "saved_searches": [
            (1, None, None, None, None),
            (2, "", 0.0, 0, []),
            (3, "VEL_ORA", 0.55, None, ["Python", "PYTHON", None]),
            (4, "port%chapter", None, 180, None),
            (5, "d:\\study $1", -1.0, None, [None]),
            (6, "📈_-ray", None, None, None),
            (7, "c++", 0.7, -10, None),
            (8, "member 1%", None, 2**31 - 1, ["mentoring", "sql"]),
            (9, None, None, None, [" python"]),
            (10, "%", 1.0, None, None),
            (11, None, 1.5, None, None),
            (12, None, None, -(2**31), None),
        ],
    }
