"""Tests for license detection on standard notice excerpts. Copyright holders and years are fictional."""

from __future__ import annotations

from moodatlas.llm import queries
from moodatlas.llm.license_rules import Rule
from moodatlas.llm.license_scan import scan_licenses
from tests.comparison import assert_rows
from tests.llm.builders import index_by_doc_id, run_corpus_sql, documents, make_docs_df

COPYRIGHT_LINE = "Copyright (c) 2020 Example Inc. and others. All rights reserved.\n"
BSD = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = (
    "3. All advertising materials mentioning features or use of this software say so. "
)
ENDORSEMENT_CLAUSE = (
    "No name may be used to endorse or promote products derived from this software. "
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
GNU = """# You can redistribute it and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""
NOTICES = {
    COPYRIGHT_LINE + BSD: ["BSD-2-Clause"],
    COPYRIGHT_LINE + BSD + ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE: ["BSD-4-Clause"],
    MIT_GRANT + "An ordinary sentence. " + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    GNU.format("", 2): ["GPL-2.0-or-later"],
    GNU.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    "It is licensed under the GNU General Public Licence, version 3.": ["GPL-3.0"],
    "Released under GPLv2": ["GPL-2.0"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "no full stop\nLICENSED UNDER THE APACHE LICENSE, VERSION 2.0\nmore": [
        "Apache-2.0"
    ],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0. Yes.": [
        "MPL-2.0"
    ],
    "Available under a Creative Commons Attribution-ShareAlike 4.0 licence.": [
        "CC-BY-SA-4.0"
    ],
    "Licensed under CC BY-NC-ND 3.0.": ["CC-BY-NC-ND-3.0"],
    "Licensed under CC BY.": ["CC-BY"],
    COPYRIGHT_LINE: ["All-Rights-Reserved"],
    "She studied at MIT and prefers the Apache License to the GPL.": [],
    "It was released under Mitchell's name.": [],
    "This is not released under the MIT License.": [],
}


def test_identifies_license_of_each_notice(spark):
    rows_by_id = index_by_doc_id(scan_licenses(documents(spark, NOTICES)))
    assert {
        text: rows_by_id[doc_id].licenses for doc_id, text in enumerate(NOTICES)
    } == NOTICES


def test_reports_out_of_order_clauses_match_spans_and_strictest_kind(spark):
    texts = [
        MIT_NOTICE + MIT_GRANT,
        "Licensed under the Frobnitz Terms.",
        f"Intro. {MIT_GRANT}{MIT_NOTICE}Photos: licensed under CC BY-NC 4.0.",
        "Copyright 2020 Example.",
    ]
    rows_by_id = index_by_doc_id(scan_licenses(documents(spark, texts)))
    assert [rows_by_id[n].kind for n in range(4)] == [
        "unknown",
        "unknown",
        "noncommercial",
        "none",
    ]
    assert rows_by_id[0].unmatched == ["mit_notice", "mit_grant"]
    expected_matches = [
        ("MIT", "permissive", 1, 2),
        ("CC-BY-NC-4.0", "noncommercial", 3, 3),
    ]
    assert rows_by_id[2].matches == expected_matches


def test_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {
        "share": r"share under house terms (\d)",
        "credit": "credit the house",
    }
    rules = [Rule("House{}", "permissive", "share credit")]
    docs = documents(spark, ["Share under house terms 2! Credit the house."])
    assert scan_licenses(
        docs, sentence_patterns, rules, ["house"]
    ).first().licenses == ["House-2.0"]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License. "
    rows = [
        (0, None),
        (1, ""),
        (2, "Plain words. " * 100_000 + notice),
        (3, notice * 3000),
    ]
    rows += [
        (None, notice),
        (4, "[0|x|1|2] 1:mit_named=;"),
        (4, "[0|x|1|2] 1:mit_named=;"),
    ]
    expected = [
        (0, []),
        (1, []),
        (2, ["MIT"]),
        (3, ["MIT"]),
        (None, ["MIT"]),
        (4, []),
        (4, []),
    ]
    assert_rows(
        scan_licenses(make_docs_df(spark, rows)).select("doc_id", "licenses"), expected
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_licensed_sample_documents_match_keyword_search(spark, sample_dir):
    keyword_pattern = "(?i)licens|rights reserved"
    keyword_sql = (
        f"SELECT doc_id FROM documents WHERE regexp_matches(text, '{keyword_pattern}')"
    )
    licensed_df = queries.document_licenses(spark, sample_dir).filter(
        "size(licenses) > 0"
    )
    assert_rows(licensed_df.select("doc_id"), run_corpus_sql(sample_dir, keyword_sql))
