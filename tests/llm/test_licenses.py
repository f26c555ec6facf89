"""Tests for license detection on wordings not seen in training. All license notices are synthetic."""

import math
import random
import re
from functools import cache
from itertools import pairwise, permutations, product

import pytest

from guildbook.llm.corpus import DOCUMENTS
from guildbook.llm.license_templates import Templates, substring_edit_distance
from guildbook.llm.licenses import scan_licenses, train_license_model
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    read_sample_rows,
)
from tests.support import collect_dicts, collect_sorted_tuples

UNSEEN_LICENSE_TEXTS = {
    "This project is licensed under the MIT licence; see the file for details.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "# This program is free software; you can redistribute it\n# and/or modify it under the terms of the GNU General\n"
    "# Public License as published by the Free Software Foundation; either version 2.": "GPL",
    "The library is distributed under the terms of the GNU Lesser General Public License v3.": "LGPL",
    "Photo by A. Nobody, licensed under CC BY‑SA 4.0, cropped.": "CC-BY-SA",
    "Our data is released under CC BY 4.0.": "CC-BY",
    "These notes are licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "He left MIT and got a license to fly.": "unknown",
    "The Apache were released from the fort.": "unknown",
    "This work is licensed under the Frobnitz Fair Use Licence.": "unknown",
    "We reserved all the rooms, as is our right.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_license_model(DOCUMENTS.read(spark, sample_dir), max_paragraphs=500)


def test_classifies_unseen_notices_standalone_and_embedded_in_prose(spark, model):
    texts = [
        *UNSEEN_LICENSE_TEXTS,
        *(f"{prose(1, 90)} {text} {prose(2, 90)}" for text in UNSEEN_LICENSE_TEXTS),
    ]
    results = collect_sorted_tuples(
        scan_licenses(documents(spark, enumerate(texts)), model), "doc_id", "license"
    )
    assert results == list(enumerate([*UNSEEN_LICENSE_TEXTS.values()] * 2))
    assert model.held_out_accuracy > 0.97


def test_handles_extra_restrictions_negation_and_multiple_licenses(spark, model):
    notice = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    cases = {
        notice.format("Attribution-NonCommercial-NoDerivatives"): ["CC-BY-NC"],
        notice.format("Attribution-Non-Commercial"): ["CC-BY-NC"],
        notice.format("Attribution-Share Alike"): ["CC-BY-SA"],
        notice.format("Attribution"): ["CC-BY"],
        notice.format("Attribution-KeineBearbeitung"): [],
        "Released under CC BY 4.0. For non-commercial use only.": [],
        "Text is available under CC BY 4.0, and the images under CC BY-NC 4.0.": [
            "CC-BY",
            "CC-BY-NC",
        ],
        "This file is not licensed under the MIT License.": [],
        "The fork isn't distributed under the terms of the GNU General Public License.": [],
        "Dual licensed under the MIT License or the Apache License, Version 2.0.": [
            "Apache",
            "MIT",
        ],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL"],
        "MIT License": ["MIT"],
        "See http://creativecommons.org/licenses/by-nc/4.0 for the terms.": [
            "CC-BY-NC"
        ],
    }
    results = collect_sorted_tuples(
        scan_licenses(documents(spark, enumerate(cases)), model), "doc_id", "licenses"
    )
    assert dict(zip(cases, (families for _, families in results))) == cases


def test_restricted_notices_do_not_match_plain_cc_by():
    templates = Templates()
    restrictions = [
        "NC",
        "ND",
        "SA",
        "NonCommercial",
        "non commercial",
        "No-Derivs",
        "No Derivatives",
        "Share-Alike",
    ]
    formats = [
        "CC BY-{} 2.5",
        "CC BY 2.5 ({})",
        "the Creative Commons Attribution License, {}",
        "{}: CC-BY license",
    ]
    for fmt, modifiers in product(
        formats, [*permutations(restrictions, 1), *permutations(restrictions, 2)]
    ):
        assert templates.similarities(
            f"Licensed under {fmt.format(' - '.join(modifiers))}.".encode(), ["CC-BY"]
        ) == [0]


def test_unseen_license_families_have_high_unknown_probability(spark, model):
    names = [
        "Eclipse Public License 2.0",
        "GNU Free Documentation License",
        "Q Public License",
        "Fair License",
    ]
    texts = [
        fmt.format(name)
        for fmt in ("Licensed under the {}.", "Use is governed by the {}.")
        for name in names
    ]
    results = collect_dicts(scan_licenses(documents(spark, enumerate(texts)), model))
    assert all(row["unknown_chance"] > 0.8 and not row["findings"] for row in results)


def test_probabilities_match_sigmoid_of_unigram_and_bigram_weights(model):
    feature_index = {feature: i for i, feature in enumerate(model.grams.features)}
    texts = [
        text for text in [*UNSEEN_LICENSE_TEXTS, "", "the the the"] if text.isascii()
    ]
    for text, probabilities in zip(
        texts, model.probabilities([text.encode() for text in texts])
    ):
        words = re.findall("[a-z0-9]+", text.lower().replace("licenc", "licens"))
        words = [
            word if (word,) in feature_index else None
            for word in (re.sub("^v?[0-9]+$", "#", word) for word in words)
        ]
        active_indices = [
            feature_index[feature]
            for feature in {*zip(words), *pairwise(words)}
            if feature in feature_index
        ]
        logits = (
            bias + sum(weights[active_indices])
            for weights, bias in zip(model.weights, model.bias)
        )
        assert probabilities.tolist() == pytest.approx(
            [1 / (1 + math.exp(-logit)) for logit in logits], abs=1e-5
        )


def test_substring_edit_distance_matches_brute_force():
    @cache
    def edit_distance(left: tuple, right: tuple) -> int:
        if not (left and right):
            return len(left + right)
        substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
        return min(
            substitution_cost,
            edit_distance(left[1:], right) + 1,
            edit_distance(left, right[1:]) + 1,
        )

    rng = random.Random(0)
    for _ in range(300):
        template, words = (
            tuple(rng.choices("abc", k=rng.randrange(length_bound)))
            for length_bound in (7, 12)
        )
        spans = (
            words[start:stop]
            for start, stop in product(range(len(words) + 1), repeat=2)
        )
        assert substring_edit_distance(template, words) == min(
            edit_distance(template, span) for span in spans
        )


def test_detects_all_held_out_licenses_without_false_positives(spark, large_dir, model):
    patterns = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT Lic",
        "proprietary": "rights res",
    }
    expected = {
        row["doc_id"]: [
            family
            for family, pattern in patterns.items()
            if re.search(pattern, row["text"])
        ]
        for row in read_sample_rows(large_dir)
    }
    assert (
        dict(
            collect_sorted_tuples(
                scan_licenses(DOCUMENTS.read(spark, large_dir), model),
                "doc_id",
                "licenses",
            )
        )
        == expected
    )


def test_findings_include_paragraph_index_and_require_template_confirmation(
    spark, model
):
    text = f"All rights reserved.\n\n{LONG_TEXT}\nReleased under the MIT License.\n"
    (result,) = collect_dicts(scan_licenses(documents(spark, [(1, text)]), model))
    assert result["licenses"] == ["MIT", "proprietary"]
    assert [finding["paragraph"] for finding in result["findings"]] == [
        0,
        result["n_paragraphs"] - 1,
    ]
    (strict_result,) = collect_dicts(
        scan_licenses(documents(spark, [(1, text)]), model, min_similarity=1.1)
    )
    assert strict_result["license"] == "unknown" and [
        finding["confirmed"] for finding in strict_result["findings"]
    ] == [False, False]


def test_edge_case_rows_and_custom_license_family(spark, odd_docs):
    custom_notice = "Members may copy this page within the guild."
    model = train_license_model(odd_docs, [("guild", custom_notice)])
    results = collect_sorted_tuples(scan_licenses(odd_docs, model), "doc_id", "license")
    assert sort_rows(results) == sort_rows(
        (row[0], "unknown") for row in EDGE_CASE_ROWS
    )
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, [(1, custom_notice), (2, None)]), model),
        "license",
    ) == [("guild",), ("unknown",)]


def test_empty_input(no_docs):
    assert scan_licenses(no_docs, train_license_model(no_docs)).isEmpty()
