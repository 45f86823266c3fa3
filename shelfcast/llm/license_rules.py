"""Patterns for known licence sentences, and rules that map sequences of them to licences.

Patterns are matched against normalised sentences: lower-case words and numbers separated by single spaces, with
"licence" spelt "license". A version such as 2.0 therefore becomes "2 0".
"""

import re
from typing import NamedTuple

# Prefilter: only sentences containing one of these stems are scanned.
LEGAL_KEYWORD_PATTERN = r"licen[cs]|copyright|rights|warrant|permission|redistribut|domain|commons|gpl|cc(?:0|[^a-z0-9]+(?:by|attribution))"

# Maps each GNU licence family to its name pattern and versions.
GNU_FAMILIES = {
    "GPL": (
        r"gnu general public license|(?:under|license) (?:the )?(?:gnu )?gpl",
        ("2.0", "3.0"),
    ),
    "LGPL": (
        r"gnu (?:lesser|library) general public license|(?:under|license) (?:the )?(?:gnu )?lgpl",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": (
        r"gnu affero general public license|(?:under|license) (?:the )?(?:gnu )?agpl",
        ("3.0",),
    ),
}

# Creative Commons licence conditions, their valid combinations, and versions.
CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("2.0", "3.0", "4.0")

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A rule whose `sentences` identifiers must appear consecutively and in order. A `?` suffix makes one optional."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    digits = (
        rf"{major}(?: 0\b|\b(?! [1-9]\b))" if minor == "0" else rf"{major} {minor}\b"
    )
    return f" ?(?:version |v ?)?{digits}"


def _gnu_notice_patterns() -> dict[str, str]:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return {
        f"{family}-{version}": f"(?:{name_pattern}){publisher}{_version_pattern(version)}"
        for family, (name_pattern, versions) in GNU_FAMILIES.items()
        for version in versions
    }


def _cc_notice_patterns() -> dict[str, str]:
    variant_patterns = {
        variant: " ".join(map(CC_CONDITIONS.get, variant.split("-")))
        for variant in CC_VARIANTS
    }
    return {
        f"CC-{variant}-{version}": rf"\b(?:cc|creative commons) {conditions}(?: license)?{_version_pattern(version)}"
        for variant, conditions in variant_patterns.items()
        for version in CC_VERSIONS
    }


# Patterns for sentences that name a licence, keyed by SPDX identifier. SENTENCE_PATTERNS also matches the SPDX tag.
NOTICE_PATTERNS = {
    "Apache-2.0": f"apache (?:software )?license{_version_pattern('2.0')}|apache{_version_pattern('2.0')} license",
    "MIT": r"\bmit license|licensed under (?:the )?mit\b",
    "ISC": r"\bisc license",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd) license",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd) license",
    "MPL-2.0": f"mozilla public license{_version_pattern('2.0')}",
    "CC0-1.0": r"\bcc0\b|creative commons zero",
    "Unlicense": "free and unencumbered software released into the public domain|under the unlicense",
    **_gnu_notice_patterns(),
    **_cc_notice_patterns(),
}

# Patterns for clauses from the licence texts, and for modifiers that change the meaning of a notice.
CLAUSE_PATTERNS = {
    "not": r"\b(?:not|never|no longer|isn t) (?:licensed|released|distributed|available|covered) (?:under|by)\b",
    "or_later": r"\bor (?:at your option )?(?:any )?later\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_endorse": "endorse or promote products derived from this software without specific prior written permission",
    "no_warranty": r"\bas is (?:basis )?(?:without warrant|and any express or implied warrant)|without any warranty",
    "public_domain": "(?:is in|placed in|placed into|dedicated to) the public domain",
    "rights_reserved": "all rights reserved",
}

SENTENCE_PATTERNS = CLAUSE_PATTERNS | {
    name: rf"{pattern}|spdx license identifier {re.sub('[.-]', ' ', name.lower())}\b(?! [0-9])"
    for name, pattern in NOTICE_PATTERNS.items()
}


def _license_category(name: str) -> str:
    if name in ("CC0-1.0", "Unlicense"):
        return "public_domain"
    if "-NC" in name or "-ND" in name:
        return "restricted"
    if name.startswith(("LGPL", "MPL")):
        return "weak_copyleft"
    return "copyleft" if "GPL" in name or "-SA" in name else "permissive"


# A rule consumes the sentences it matches, so more specific rules must come first.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse", "no_warranty?"),
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "no_warranty?"),
    ),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice", "no_warranty?")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "no_warranty")),
    LicenseRule("ISC", "permissive", ("isc_grant",)),
    *[
        LicenseRule(f"{name}-or-later", _license_category(name), (name, "or_later"))
        for name in _gnu_notice_patterns()
    ],
    *[
        LicenseRule(
            f"{name}-only" if "GPL" in name else name, _license_category(name), (name,)
        )
        for name in NOTICE_PATTERNS
    ],
    LicenseRule("LicenseRef-public-domain", "public_domain", ("public_domain",)),
    LicenseRule("LicenseRef-all-rights-reserved", "reserved", ("rights_reserved",)),
)
