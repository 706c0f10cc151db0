"""Patterns for known licence sentences, and rules that map sentence sequences to licences."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseRule:
    """A rule mapping an ordered sequence of sentences to a licence, named by its SPDX identifier if it has one."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Case-insensitive pre-filter: every known sentence contains one of these, so other sentences can skip normalisation.
KEYWORD_PATTERN = "licen[cs]|rights|permission|redistribut|endorse|warrant|domain|under|subject|governed|later"

_GRANT = (
    r"(?<!not |never |no longer )(?:(?:licensed|released|distributed|available|published|modify it|this file to you)"
    r" under|subject to|governed by)(?: the terms of)?(?: the| an?)? "
)
_TAG = "spdx license identifier "
_PUBLISHED = "(?: as published by the free software foundation)?(?: either)?"
# "Or later" is common in ordinary text, so it only matches at the start of a sentence or after a licence mention.
_MENTION = r"\b(?:licens|[al]?gpl)"
_LICENSE_CONTEXT = rf"(?:(?<!\S )|{_MENTION}(?:(?!{_MENTION}).)*? )"


def _grant_pattern(name: str) -> str:
    return f"(?:{_GRANT}|{_TAG})(?:{name})"


def _version_pattern(version: str) -> str:
    return f" ?(?:version |v ?)?{version}"


def _gnu_pattern(name: str, abbreviation: str, version: str) -> str:
    return _grant_pattern(
        f"(?:gnu )?(?:{name}general public license|{abbreviation}){_PUBLISHED}{_version_pattern(version)}"
    )


def _creative_commons_pattern(terms: str) -> str:
    return _grant_pattern(
        f"(?:cc by|creative commons attribution){terms}(?: license)?{_version_pattern('4 0')}"
    )


_NON_COMMERCIAL = " (?:nc|non ?commercial)"
_SHARE_ALIKE = " (?:sa|share ?alike)"
_NO_DERIVATIVES = r" (?:nd|no ?deriv\w+)"

# Maps each sentence id to a regex over normalised sentences. The wording comes from the public licence texts.
SENTENCE_PATTERNS = {
    "mit_notice": _grant_pattern("mit"),
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "mit_disclaimer": "the software is provided as is without warranty of any kind",
    "isc_notice": _grant_pattern("isc"),
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose"
    " with or without fee is hereby granted provided that",
    "bsd2_notice": _grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "bsd3_notice": _grant_pattern("bsd 3 clause|3 clause bsd|new bsd"),
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache2_notice": _grant_pattern(
        f"apache(?: software)?(?: license)?{_version_pattern('2')}"
    ),
    "mpl2_notice": _grant_pattern(
        f"(?:mozilla public license|mpl){_version_pattern('2')}"
    ),
    "lgpl21_notice": _gnu_pattern("lesser ", "lgpl", "2 1"),
    "lgpl3_notice": _gnu_pattern("lesser ", "lgpl", "3"),
    "gpl2_notice": _gnu_pattern("", "gpl", "2"),
    "gpl3_notice": _gnu_pattern("", "gpl", "3"),
    "agpl3_notice": _gnu_pattern("affero ", "agpl", "3"),
    "or_later": f"{_LICENSE_CONTEXT}or(?: at your option)?(?: any)? later|or(?: at your option)? any later version",
    "cc0_notice": _grant_pattern("cc0|creative commons zero"),
    "cc_by_notice": _creative_commons_pattern(""),
    "cc_by_sa_notice": _creative_commons_pattern(_SHARE_ALIKE),
    "cc_by_nd_notice": _creative_commons_pattern(_NO_DERIVATIVES),
    "cc_by_nc_notice": _creative_commons_pattern(_NON_COMMERCIAL),
    "cc_by_nc_sa_notice": _creative_commons_pattern(_NON_COMMERCIAL + _SHARE_ALIKE),
    "cc_by_nc_nd_notice": _creative_commons_pattern(_NON_COMMERCIAL + _NO_DERIVATIVES),
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "rights_reserved": "all rights reserved",
}

_BSD = ("bsd_grant", "bsd_source", "bsd_binary")

# The first rule that matches at a sentence takes precedence, so list each rule before any shorter rule it extends.
RULES = (
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_condition")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "mit_disclaimer")),
    LicenseRule("MIT", "permissive", ("mit_notice",)),
    LicenseRule("ISC", "permissive", ("isc_grant",)),
    LicenseRule("ISC", "permissive", ("isc_notice",)),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement")),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd3_notice",)),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd2_notice",)),
    # BSD licences start with "All rights reserved", which should not be classified as proprietary.
    LicenseRule(
        "BSD-3-Clause", "permissive", ("rights_reserved", *_BSD, "bsd_endorsement")
    ),
    LicenseRule("BSD-2-Clause", "permissive", ("rights_reserved", *_BSD)),
    LicenseRule("Apache-2.0", "permissive", ("apache2_notice",)),
    LicenseRule("MPL-2.0", "weak-copyleft", ("mpl2_notice",)),
    LicenseRule("LGPL-2.1-or-later", "weak-copyleft", ("lgpl21_notice", "or_later")),
    LicenseRule("LGPL-2.1-only", "weak-copyleft", ("lgpl21_notice",)),
    LicenseRule("LGPL-3.0-or-later", "weak-copyleft", ("lgpl3_notice", "or_later")),
    LicenseRule("LGPL-3.0-only", "weak-copyleft", ("lgpl3_notice",)),
    LicenseRule("GPL-2.0-or-later", "copyleft", ("gpl2_notice", "or_later")),
    LicenseRule("GPL-2.0-only", "copyleft", ("gpl2_notice",)),
    LicenseRule("GPL-3.0-or-later", "copyleft", ("gpl3_notice", "or_later")),
    LicenseRule("GPL-3.0-only", "copyleft", ("gpl3_notice",)),
    LicenseRule("AGPL-3.0-or-later", "copyleft", ("agpl3_notice", "or_later")),
    LicenseRule("AGPL-3.0-only", "copyleft", ("agpl3_notice",)),
    LicenseRule("CC0-1.0", "public-domain", ("cc0_notice",)),
    LicenseRule("CC-BY-4.0", "permissive", ("cc_by_notice",)),
    LicenseRule("CC-BY-SA-4.0", "copyleft", ("cc_by_sa_notice",)),
    LicenseRule("CC-BY-ND-4.0", "restricted", ("cc_by_nd_notice",)),
    LicenseRule("CC-BY-NC-4.0", "restricted", ("cc_by_nc_notice",)),
    LicenseRule("CC-BY-NC-SA-4.0", "restricted", ("cc_by_nc_sa_notice",)),
    LicenseRule("CC-BY-NC-ND-4.0", "restricted", ("cc_by_nc_nd_notice",)),
    LicenseRule("Unlicense", "public-domain", ("unlicense_grant",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)
