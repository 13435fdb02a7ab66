"""Default licence sentence patterns and rules for ``licenses.scan_licenses``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# In priority order: a text gets the first matching category. "All rights reserved" also appears in
# the header of many open licences, so it applies only when no licence grant is found.
CATEGORIES = ("restricted", "copyleft", "permissive", "public-domain", "reserved")


class LicenseRule(NamedTuple):
    """An ordered sequence of sentence ids that identifies a licence. ``ID?`` marks an optional id."""

    license: str
    category: str
    sentences: str


@dataclass(frozen=True)
class Catalog:
    """The patterns and rules used by a licence scan.

    ``sentences`` maps identifiers to regular expressions, which are matched against lowercased
    sentences with all punctuation removed except the dots in version numbers. Sentences are
    prefiltered on ``legal_words``, so any match of a pattern must contain one of those words. An
    unmatched sentence is reported as unknown if it matches ``unknown_pattern``. Earlier ``rules``
    take precedence.
    """

    legal_words: Sequence[str]
    unknown_pattern: str
    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]


_UNDER_PATTERN = (
    r"(?:under|subject to|governed by|license) (?:the terms of )?(?:the |an? )?"
)
_VERSION_PREFIX_PATTERN = r" ?(?:version |v ?)?"
_PUBLISHED_BY_PATTERN = (
    r"(?: as published by the free software foundation)?(?: either)?"
)
_GNU_NAMES = {
    "GPL": r"(?:gnu )?(?:general public license|gpl)",
    "LGPL": r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "AGPL": r"(?:gnu )?(?:affero general public license|agpl)",
}
_GNU_LICENSES = ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
_CC_TERMS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv\\w+",
    "SA": "sa|share ?alike",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_PREFIX_PATTERN = rf"{_UNDER_PATTERN}(?:cc|creative commons) (?:by|attribution)"


def _build_version_pattern(version: str) -> str:
    """Build a regex for a version number, treating a trailing ``.0`` as optional."""
    major, minor = version.split(".")
    return rf"{major}(?:\.0)?(?!\.)" if minor == "0" else rf"{major}\.{minor}"


def _build_gnu_pattern(name: str) -> str:
    family, version = name.split("-")
    return f"{_UNDER_PATTERN}{_GNU_NAMES[family]}{_PUBLISHED_BY_PATTERN}{_VERSION_PREFIX_PATTERN}{_build_version_pattern(version)}"


def _build_cc_pattern(variant: str) -> str:
    terms = "".join(f" (?:{_CC_TERMS[term]})" for term in variant.split("-")[1:])
    return rf"{_CC_PREFIX_PATTERN}{terms}(?! (?:{'|'.join(_CC_TERMS.values())})\b)"


# Patterns for the distinctive phrase in each sentence of the common licence notices.
_SENTENCE_PATTERNS = {
    "RIGHTS_RESERVED": r"all rights reserved",
    "MIT_NAME": rf"{_UNDER_PATTERN}mit license|license mit|^(?:the )?mit license",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"the above copyright notice and this permission notice shall be included",
    "AS_IS": r"software is provided as is without warranty of any kind",
    "ISC_NAME": rf"{_UNDER_PATTERN}isc license",
    "ISC_GRANT": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted provided",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software",
    "BSD_2_NAME": rf"{_UNDER_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD_3_NAME": rf"{_UNDER_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "APACHE_2_NAME": rf"{_UNDER_PATTERN}apache(?: software)?(?: license)?{_VERSION_PREFIX_PATTERN}{_build_version_pattern('2.0')}",
    "APACHE_COMPLIANCE": r"you may not use this file except in compliance with the license",
    "APACHE_OBTAIN": r"you may obtain a copy of the license at",
    "APACHE_AS_IS": r"software distributed under the license is distributed on an as is basis",
    "APACHE_SEE": r"see the license for the specific language governing",
    "MPL_2_NAME": rf"{_UNDER_PATTERN}(?:mozilla public license|mpl license){_VERSION_PREFIX_PATTERN}{_build_version_pattern('2.0')}",
    "EPL_2_NAME": rf"{_UNDER_PATTERN}eclipse public license{_VERSION_PREFIX_PATTERN}{_build_version_pattern('2.0')}",
    **{name: _build_gnu_pattern(name) for name in _GNU_LICENSES},
    "OR_LATER": r"(?<=\d |license )or (?:at your option )?(?:any )?later",
    "GNU_NO_WARRANTY": r"in the hope that it will be useful but without any warranty",
    "GNU_SEE": r"see the gnu (?:\w+ )?general public license for more details",
    "GNU_COPY": r"should have received a copy of the gnu (?:\w+ )?general public license",
    **{f"CC-{variant}": _build_cc_pattern(variant) for variant in _CC_CATEGORIES},
    **{
        f"CC_{v}": rf"(?<=cc |commons )(?:by|attribution)[a-z ]{{1,40}}{v}"
        for v in _CC_VERSIONS
    },
    "CC0_NAME": rf"{_UNDER_PATTERN}(?:creative commons )?(?:cc0|creative commons zero)",
    "UNLICENSE": r"this is free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": r"(?:dedicated to|placed in|released into|work is in) the public domain",
}

_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("BSD-3-Clause", "permissive", "BSD_3_NAME"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_2_NAME"),
    LicenseRule("MIT", "permissive", "MIT_NAME? MIT_GRANT MIT_NOTICE AS_IS?"),
    LicenseRule("MIT", "permissive", "MIT_NAME"),
    LicenseRule("ISC", "permissive", "ISC_GRANT"),
    LicenseRule("ISC", "permissive", "ISC_NAME"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "APACHE_2_NAME APACHE_COMPLIANCE? APACHE_OBTAIN? APACHE_AS_IS? APACHE_SEE?",
    ),
    LicenseRule("MPL-2.0", "copyleft", "MPL_2_NAME"),
    LicenseRule("EPL-2.0", "copyleft", "EPL_2_NAME"),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", f"{name} OR_LATER")
        for name in _GNU_LICENSES
    ),
    *(LicenseRule(f"{name}-only", "copyleft", name) for name in _GNU_LICENSES),
    *(
        LicenseRule(f"CC-{variant}-{version}", category, f"CC-{variant} CC_{version}")
        for variant, category in _CC_CATEGORIES.items()
        for version in _CC_VERSIONS
    ),
    *(
        LicenseRule(f"CC-{variant}", category, f"CC-{variant}")
        for variant, category in _CC_CATEGORIES.items()
    ),
    LicenseRule("CC0-1.0", "public-domain", "CC0_NAME"),
    LicenseRule("Unlicense", "public-domain", "UNLICENSE PUBLIC_DOMAIN?"),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "PUBLIC_DOMAIN"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", "RIGHTS_RESERVED"),
)

CATALOG = Catalog(
    legal_words=(
        *(
            "licen",
            "rights",
            "copyright",
            "permission",
            "warrant",
            "redistribut",
            "software",
        ),
        *("domain", "commons", "apache", "gpl", "bsd", "cc by", "cc-by", "cc0"),
    ),
    unknown_pattern=r"\b(?:licens|redistribut|warrant(?:y|ies)|permission|(?:shall|must) not)",
    sentences=_SENTENCE_PATTERNS,
    rules=_RULES,
)
