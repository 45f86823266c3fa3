"""Tests for licence detection in notices and licence texts."""

import textwrap

import pytest

from shelfcast.llm import licenses
from shelfcast.llm.license_rules import (
    CC_VARIANTS,
    CC_VERSIONS,
    GNU_FAMILIES,
    NOTICE_PATTERNS,
    SENTENCE_PATTERNS,
)
from tests.helpers import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

# Sentences from the BSD and MIT licences.
BSD_SENTENCES = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software without specific prior"
    " written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "The above copyright notice and this permission notice shall be included in all copies of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]


def format_as_comment(*sentences: str) -> str:
    return textwrap.indent(
        "\n\n".join(textwrap.fill(sentence, 50) for sentence in sentences), " * "
    )


CASES = {
    "Released under the MIT License.": ["MIT"],
    "junk*** |\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "a Creative Commons Attribution-ShareAlike 3.0 Unported licence": ["CC-BY-SA-3.0"],
    "Available under CC Attribution-ShareAlike 4.0.": ["CC-BY-SA-4.0"],
    "LICENSED UNDER THE APACHE LICENCE,\nVERSION 2.0": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Under the GNU Lesser General Public License v2.1 or later.": ["LGPL-2.1-or-later"],
    format_as_comment(
        "You can redistribute it under the terms of the GNU General Public License as published by the Free"
        " Software Foundation; either version 2 of the License, or (at your option) any later version."
    ): ["GPL-2.0-or-later"],
    "Licensed under GPLv3 or later": ["GPL-3.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause\nint x;": ["BSD-3-Clause"],
    "# SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "Subject to the Mozilla Public License, v. 2.0. More text.": ["MPL-2.0"],
    "Take the Apache License 2.0 or the MIT license. The MIT license is shorter.": [
        "Apache-2.0",
        "MIT",
    ],
    format_as_comment("Copyright 2020. All rights reserved.", *BSD_SENTENCES): [
        "LicenseRef-all-rights-reserved",
        "BSD-3-Clause",
    ],
    format_as_comment(*BSD_SENTENCES[:3]): ["BSD-2-Clause"],
    format_as_comment(*reversed(BSD_SENTENCES)): [],
    format_as_comment(*MIT): ["MIT"],
    format_as_comment(MIT[0], MIT[2]): ["MIT-0"],
    format_as_comment(MIT[0], "Permission ends on Sundays.", MIT[1]): [],
    "This file is not licensed under the MIT License.": [],
    "Submit licence forms mit Lizenz.": [],
    generate_text(1, 50_000)
    + "\nAll rights reserved.": ["LicenseRef-all-rights-reserved"],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = index_by_key(
        licenses.scan_licenses(make_documents_df(spark, list(CASES))), "doc_id"
    )
    return {text: rows[doc_id] for doc_id, text in enumerate(CASES)}


def test_rules_match_sentences_in_order(scanned):
    assert [row["licenses"] for row in scanned.values()] == list(CASES.values())


def test_grant_overrides_rights_reserved_and_unknown_sentences_are_reported(scanned):
    row = scanned[
        format_as_comment("Copyright 2020. All rights reserved.", *BSD_SENTENCES)
    ]
    assert (row["license"], row["category"]) == ("BSD-3-Clause", "permissive")
    assert row["sentence_ids"] == [
        "unknown",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "bsd_endorse",
    ]
    assert (
        scanned[None]["license"],
        scanned[None]["category"],
        scanned[None]["sentence_ids"],
    ) == (None, None, [])


def test_all_known_sentences_pass_legal_keyword_filter(spark):
    cc_full_names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "SA": "ShareAlike",
        "ND": "NoDerivatives",
    }
    examples = [
        *[(name, f"SPDX-License-Identifier: {name}") for name in NOTICE_PATTERNS],
        *[
            (f"CC-{variant}-{version}", f"{publisher} {conditions} {version}")
            for variant in CC_VARIANTS
            for version in CC_VERSIONS
            for publisher in ("CC", "(cc)", "Creative Commons")
            for conditions in (
                variant,
                "-".join(map(cc_full_names.get, variant.split("-"))),
            )
        ],
        *[
            (f"{name}-{n}", f"Under the {name} {n}")
            for name, (_, versions) in GNU_FAMILIES.items()
            for n in versions
        ],
        *zip(("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"), BSD_SENTENCES),
        *zip(("mit_grant", "mit_notice", "no_warranty"), MIT),
        *[
            (name, f"{name} Licence")
            for name in ("Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")
        ],
        ("GPL-3.0", "GNU General Public License v3"),
        ("MPL-2.0", "Mozilla Public License 2.0"),
        ("CC0-1.0", "CC0"),
        ("CC0-1.0", "Creative Commons Zero"),
        ("Unlicense", "Under the Unlicense"),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        (
            "isc_grant",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without",
        ),
        ("no_warranty", "WITHOUT ANY WARRANTY"),
        ("public_domain", "Dedicated to the public domain."),
        ("rights_reserved", "All rights reserved."),
        # These two patterns only modify a notice, so the notice supplies the keyword.
        ("not", "Not available under CC Attribution 4.0."),
        ("or_later", "Under GPLv2 or later."),
    ]
    rows = index_by_key(
        licenses.scan_licenses(
            make_documents_df(spark, [text for _, text in examples])
        ),
        "doc_id",
    )
    assert {name for name, _ in examples} == set(SENTENCE_PATTERNS)
    assert [
        text
        for doc_id, (name, text) in enumerate(examples)
        if name not in rows[doc_id]["sentence_ids"]
    ] == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    licenses.scan_licenses(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
