"""Sentence patterns for well-known licences and notices, and the rules that identify each licence.

Patterns are matched against normalised sentences: lower-case words and version numbers separated by
single spaces, with the spelling "license". A pattern has at most one capture group, the version.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence name, its kind, and the ordered sentence identifiers that match it.

    An identifier ending in ``?`` is optional. ``{}`` in the name is replaced with a hyphen and the
    version captured from the first sentence, or removed if there is no version.
    """

    license: str
    kind: str
    sentences: str


# Licence kinds, ordered from least to most restrictive.
KINDS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)

_GRANT = (
    r"(?<!not )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|subject to|governed by|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_GNU_VERSION_PATTERN = (
    r"(?:(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"
    r"(\d(?:\.\d)?))?"
)
_CC = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_CC_VERSION_PATTERN = rf"(?! {_NC}| {_SA}| {_ND})(?: (\d\.\d))?"

SENTENCE_PATTERNS = {
    "copyright": r"copyright(?: c)? (?:19|20)\d\d",
    "all_rights_reserved": "all rights reserved",
    "no_copying": r"unauthori[sz]ed (?:copying|reproduction|use) .{0,100}prohibited",
    "mit_named": _GRANT + "mit",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "no_warranty": "the software is provided as is without warranty of any kind",
    "isc_named": _GRANT + "isc",
    "isc_grant": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose"
    ),
    "isc_no_warranty": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd_named": _GRANT + "bsd(?! [23] clause)",
    "bsd_2_named": _GRANT + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_named": _GRANT + "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_no_warranty": "this software is provided by .{1,120} as is and any express or implied",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "apache_named": _GRANT
    + r"apache(?: software)?(?: license)?(?:(?: version | v ?| )(\d\.\d))?",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_no_warranty": "distributed under the license is distributed on an as is basis",
    "gpl_named": _GRANT
    + "(?:gnu general public license|(?:gnu )?gpl)"
    + _GNU_VERSION_PATTERN,
    "lgpl_named": (
        _GRANT
        + "(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)"
        + _GNU_VERSION_PATTERN
    ),
    "agpl_named": _GRANT
    + "(?:gnu affero general public license|(?:gnu )?agpl)"
    + _GNU_VERSION_PATTERN,
    "gfdl_named": _GRANT
    + "(?:gnu free documentation license|gfdl)"
    + _GNU_VERSION_PATTERN,
    "or_later": r"(?:any later version|v?\d or later)",
    "gnu_no_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "mpl_named": _GRANT + "(?:mozilla public license|mpl)" + _GNU_VERSION_PATTERN,
    "unlicense": "this is free and unencumbered software released into the public domain",
    "public_domain": (
        "(?:is|are) (?:hereby )?(?:dedicated to|placed in|released into) the public domain"
    ),
    "cc_zero": _GRANT + "(?:cc0|creative commons zero)",
    "cc_by": f"{_GRANT}{_CC}{_CC_VERSION_PATTERN}",
    "cc_by_sa": f"{_GRANT}{_CC} {_SA}{_CC_VERSION_PATTERN}",
    "cc_by_nd": f"{_GRANT}{_CC} {_ND}{_CC_VERSION_PATTERN}",
    "cc_by_nc": f"{_GRANT}{_CC} {_NC}{_CC_VERSION_PATTERN}",
    "cc_by_nc_sa": f"{_GRANT}{_CC} {_NC} {_SA}{_CC_VERSION_PATTERN}",
    "cc_by_nc_nd": f"{_GRANT}{_CC} {_NC} {_ND}{_CC_VERSION_PATTERN}",
}

# Every sentence above contains one of these substrings, so other sentences can skip regex matching.
PREFILTER_KEYWORDS = (
    "licens",
    "licenc",
    "copy",
    "reserved",
    "prohibited",
    "software",
    "version",
    "later",
    "warranty",
    "domain",
    "under",
    "subject",
    "governed",
    "redistribution",
)

_BSD_CORE = "bsd_grant bsd_source bsd_binary"
_GNU = {
    "AGPL": "agpl_named",
    "LGPL": "lgpl_named",
    "GPL": "gpl_named",
    "GFDL": "gfdl_named",
}

# Order matters: each rule consumes the sentences it matches, so later rules cannot match them.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_CORE} bsd_advertising bsd_endorsement bsd_no_warranty?",
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD_CORE} bsd_endorsement bsd_no_warranty?"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD_CORE} bsd_no_warranty?"),
    Rule("BSD-3-Clause", "permissive", "bsd_3_named"),
    Rule("BSD-2-Clause", "permissive", "bsd_2_named"),
    Rule("BSD", "permissive", "bsd_named"),
    Rule("MIT", "permissive", "mit_grant mit_notice no_warranty?"),
    Rule("MIT-0", "permissive", "mit_grant no_warranty"),
    Rule("MIT", "permissive", "mit_named"),
    Rule("ISC", "permissive", "isc_grant isc_no_warranty"),
    Rule("ISC", "permissive", "isc_named"),
    Rule("Zlib", "permissive", "zlib_grant zlib_origin zlib_altered"),
    Rule(
        "Apache{}",
        "permissive",
        "apache_named apache_compliance? apache_copy? apache_no_warranty?",
    ),
    *(
        Rule(
            name + "{}-or-later", "copyleft", f"{sentence_id} or_later gnu_no_warranty?"
        )
        for name, sentence_id in _GNU.items()
    ),
    *(
        Rule(name + "{}", "copyleft", f"{sentence_id} gnu_no_warranty?")
        for name, sentence_id in _GNU.items()
    ),
    Rule("MPL{}", "copyleft", "mpl_named"),
    Rule("Unlicense", "public_domain", "unlicense no_warranty?"),
    Rule("CC0-1.0", "public_domain", "cc_zero"),
    Rule("Public-Domain", "public_domain", "public_domain"),
    Rule("CC-BY{}", "permissive", "cc_by"),
    Rule("CC-BY-SA{}", "copyleft", "cc_by_sa"),
    Rule("CC-BY-ND{}", "no_derivatives", "cc_by_nd"),
    Rule("CC-BY-NC{}", "noncommercial", "cc_by_nc"),
    Rule("CC-BY-NC-SA{}", "noncommercial", "cc_by_nc_sa"),
    Rule("CC-BY-NC-ND{}", "noncommercial", "cc_by_nc_nd"),
    Rule("Proprietary", "proprietary", "no_copying"),
    Rule("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
)

# Optional prefix of any licence. "All rights reserved" in this position is not proprietary.
PREAMBLE = "copyright all_rights_reserved?"
