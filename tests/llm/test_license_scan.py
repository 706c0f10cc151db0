"""Tests for license detection on synthetic notices that quote public licenses."""

import pytest

from tests.llm.support import (
    create_documents_df,
    preserves_conflicting_columns,
    get_query_plan,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows
from txnrisk.llm.license_rules import SENTENCE_PATTERNS, LicenseRule
from txnrisk.llm.license_scan import scan_licenses
from txnrisk.llm.queries import license_report

BSD_OPENING = """/* Copyright (c) 2020 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this. "
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
CASES = [
    (None, [], None),
    ("", [], None),
    ("She lost her driving license. Er kam mit dem Bus, sooner or later.", [], None),
    ("This is not licensed under the MIT License.", [], None),
    (BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_NAME, ["BSD-3-Clause"], "permissive"),
    (BSD_OPENING + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_OPENING + BSD_BINARY + BSD_SOURCE, ["All-Rights-Reserved"], "proprietary"),
    (MIT_GRANT + "One. Two. " + MIT_CONDITION, ["MIT"], "permissive"),
    (MIT_GRANT + "One. Two. Three. " + MIT_CONDITION, [], None),
    (MIT_CONDITION + MIT_GRANT, [], None),
    ("RELEASED!! UNDER!! THE!! MIT!! LICENCE", [], None),
    ("RELEASED   UNDER\r\nTHE MIT LICENCE", ["MIT"], "permissive"),
    (
        "# You can redistribute it and/or modify it under the terms of the GNU Lesser General\n"
        "# Public License as published by the Free Software Foundation; either\n"
        "# version 2.1 of the License, or (at your option) any later version.",
        ["LGPL-2.1-or-later"],
        "weak-copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-only\nint main() {}",
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    (
        "Licensed under CC BY-NC-SA 4.0\nReleased under the MIT License. " * 2,
        ["CC-BY-NC-SA-4.0", "MIT"],
        "restricted",
    ),
    (
        "Words about rights. " * 5000 + "x" * 500_000 + "\nLicensed under CC BY 4.0.",
        ["CC-BY-4.0"],
        "permissive",
    ),
]


def test_detects_licenses_in_notices_and_edge_case_rows(spark):
    rows = [
        *((doc_id, text) for doc_id, (text, *_) in enumerate(CASES)),
        (4, CASES[4][0]),
        (None, CASES[4][0]),
    ]
    actual = collect_rows(
        scan_licenses(
            with_conflicting_columns(create_documents_df(spark, rows), "licenses")
        )
    )
    expected = [case[1:] for case in (*CASES, CASES[4], CASES[4])]
    assert [(row["licenses"], row["license_category"]) for row in actual] == expected
    assert actual[5]["license_sentences"] == [
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]
    assert preserves_conflicting_columns(actual)


def test_keyword_prefilter_misses_no_sentence_pattern(spark):
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0"]
    names += [
        f"{name}-only" for name in ("LGPL-2.1", "LGPL-3.0", "GPL-2.0", "AGPL-3.0")
    ]
    names += [f"CC-BY{terms}-4.0" for terms in ("", "-ND", "-NC-SA", "-NC-ND")]
    grants = ("Published under", "Subject to", "GOVERNED BY")
    notices = {
        **{f"{grant} {name}.": name for grant in grants for name in names},
        "Released under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Distributed under the terms of the GNU GPL v3.": "GPL-3.0-only",
        "Text is available under Creative Commons Attribution-ShareAlike 4.0.": "CC-BY-SA-4.0",
        "Released under Apache 2.0.": "Apache-2.0",
        "License: released under GPLv3 (see COPYING) or later.": "GPL-3.0-or-later",
        "Licensed under the GPL v2. Or, at your option, any later version.": "GPL-2.0-or-later",
        "Licensed under the GPL v2. (Or later.)": "GPL-2.0-or-later",
        "Licensed under the GPL v2. It runs under Python 3.8 or later.": "GPL-2.0-only",
        "Released under GPL v2 " + "and so on " * 20_000: "GPL-2.0-only",
        BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_NAME: "BSD-3-Clause",
        MIT_GRANT + MIT_CONDITION: "MIT",
        MIT_GRANT
        + 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.': "MIT-0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted, provided that this notice appears.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    docs = create_documents_df(spark, enumerate(notices))
    actual = collect_rows(scan_licenses(docs))
    assert [row["licenses"] for row in actual] == [[name] for name in notices.values()]
    assert {name for row in actual for name in row["license_sentences"]} == set(
        SENTENCE_PATTERNS
    )
    assert actual == collect_rows(scan_licenses(docs, cues=""))


def test_scans_stored_documents_without_python_udf_or_shuffle(spark, medium_dir):
    report_df = license_report(spark, medium_dir)
    expected = {
        row["doc_id"]: {
            name for notice, name in NOTICES.items() if notice in row["text"]
        }
        for row in read_parquet_rows(medium_dir, "documents")
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: set(row["licenses"]) for row in collect_rows(report_df)
    } == expected
    assert not uses_python_udf(report_df)
    assert "Exchange" not in get_query_plan(report_df)


def test_first_matching_rule_takes_precedence(spark):
    sentences = {"a": "first thing", "b": "second thing"}
    rules = [
        LicenseRule("Both", "copyleft", ("a", "b")),
        LicenseRule("One", "permissive", ("a",)),
    ]
    docs = create_documents_df(spark, [(1, "First thing. Second thing.")])
    assert [
        scan_licenses(docs, order, sentences, "thing").first().licenses
        for order in (rules, rules[::-1])
    ] == [
        ["Both"],
        ["One"],
    ]
    assert (
        scan_licenses(
            create_documents_df(spark, []), rules, sentences, "thing"
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="known sentences"):
        scan_licenses(docs, rules)
