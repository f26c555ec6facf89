"""License notice text used to train the license classifier and validate its predictions."""

from itertools import product

# Spelling variants of each Creative Commons condition across license versions.
_CONDITIONS = {
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
    "SA": ["ShareAlike", "Share Alike"],
}


def _creative_commons(*conditions: str) -> list[str]:
    abbreviation = "-".join(["BY", *conditions])
    full_names = [
        "-".join(["Attribution", *words])
        for words in product(*map(_CONDITIONS.get, conditions))
    ]
    return [
        f"CC {abbreviation}",
        f"CC {abbreviation} 4.0",
        f"Creative Commons {abbreviation} 4.0",
        f"creativecommons.org/licenses/{abbreviation.lower()}/4.0/",
        f"Creative Commons {full_names[0]} 3.0",
        f"the Creative Commons {full_names[0]} License",
        *(
            f"a Creative Commons {name} 4.0 International License"
            for name in full_names
        ),
    ]


# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
        "Apache-2.0",
    ],
    "BSD": [
        "the BSD 3-Clause License",
        "the BSD License",
        "a BSD-style license",
        "BSD-2-Clause",
    ],
    "MIT": ["the MIT License", "the Expat License", "MIT"],
    "ISC": ["the ISC License", "ISC"],
    "MPL": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ],
    "GPL": [
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"],
    "CC-BY": _creative_commons(),
    "CC-BY-SA": _creative_commons("SA"),
    "CC-BY-ND": _creative_commons("ND"),
    "CC-BY-NC": [
        *_creative_commons("NC"),
        *_creative_commons("NC", "SA"),
        *_creative_commons("NC", "ND"),
    ],
    "public-domain": [
        "the CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "the Unlicense",
    ],
}

# Declaration templates with a placeholder for the license name.
PHRASINGS = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}.",
    "SPDX-License-Identifier: {}.",
]

# Tokens that do not distinguish licenses, and tokens that negate a declaration ("t" comes from tokenizing "n't").
STOP_WORDS = frozenset("a an the v version international unported generic".split())
NEGATIONS = frozenset("not t never longer neither nor formerly previously".split())

# Regex patterns for restrictions that can apply to any license, and the families that are already restrictive.
RESTRICTIONS = {
    "noncommercial": "non ?commercial(ly)?|no commercial|not for commercial",
    "noderivatives": "no ?deriv(s|atives?)( works)?",
    "sharealike": "share ?alike",
}
RESTRICTIVE_FAMILIES = frozenset(["CC-BY-NC", "proprietary"])
# If one of these suffixes appears elsewhere in the sentence, the matched name is only part of another license's name.
RESTRICTING_SUFFIXES = {
    "CC-BY": ["nc", "nd", "sa"],
    "CC-BY-SA": ["nc", "nd"],
    "CC-BY-ND": ["nc"],
}

# Distinctive excerpts from the public license texts, plus standard proprietary notices.
PASSAGES = {
    "Apache": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
    ],
}

# Sentences that resemble a license declaration but do not declare a known family.
HARD_NEGATIVES = [
    "She studied at MIT and later lost her driving license.",
    "The Apache people live in the south-west, and the Apache server is named after them.",
    "The prisoner was released under the terms of the treaty.",
    "The general public is not admitted without a permit.",
    "The pub is licensed under the Licensing Act to sell wine.",
    "All seats are reserved, and human rights apply to all.",
    "Please cc me by Friday on version 4.0, version 3.0 or version 2.0.",
    "The commons are open to any creative person free of charge.",
    "This program is free to attend, and the source code is available.",
    "The gnu is an antelope; BSD and Mozilla are software projects.",
    "The domain name is public, and this work is in progress.",
]
NEGATED_PHRASINGS = [
    "It is not released under {}.",
    "This work is no longer available under {}.",
    "Not licensed under {}.",
]

# Held out from training for calibration: extra phrasings, and public licenses outside the families above.
HELD_OUT_PHRASINGS = [
    "The content is made available under {}, unless noted otherwise.",
    "We publish these figures under {}.",
    "Project license: {}",
]
OTHER_LICENSE_NAMES = [
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Common Development and Distribution License",
    "the European Union Public License 1.2",
    "the GNU All-permissive License",
    "the Microsoft Public License",
    "the Open Database License",
    "the SIL Open Font License, Version 1.1",
    "the Server Side Public License",
    "a Creative Commons Sampling Plus 1.0 License",
    "EUPL-1.2",
    "Zlib",
]


def names() -> list[tuple[str, str]]:
    """Return all known license names as (family, name) pairs."""
    return [
        (family, name)
        for family, family_names in LICENSE_NAMES.items()
        for name in family_names
    ]


def passages() -> list[tuple[str, str]]:
    """Return all known license passages as (family, passage) pairs."""
    return [
        (family, passage)
        for family, family_passages in PASSAGES.items()
        for passage in family_passages
    ]
