"""Tests for license detection.

The notices use public license wording; copyright holders and surrounding text are synthetic.
"""

import re

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    add_conflicting_columns,
    create_docs_df,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support.compare import collect_by_key, get_physical_plan, read_table_records
from trainfeed.llm import queries
from trainfeed.llm.licenses import scan_licenses

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
BSD_TEMPLATE = """/*
 * Copyright (c) 2020 Example Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.{}
 * 2. Redistributions in binary form must reproduce the above copyright notice.{}
 */"""
ENDORSEMENT_CLAUSE = """ 3. Neither the name of Example nor the names of its contributors may be used to
 * endorse or promote products derived from this software without permission."""
GPL = """# This program is free software: you can redistribute it under the terms of the GNU
# {}General Public License as published by the Free Software Foundation, either version {} of the
# License, or (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of it.
The above copyright notice and this permission notice shall be included in all copies."""
CASES = [
    (BSD_TEMPLATE.format("", ""), [ALL_RIGHTS_RESERVED, "BSD-2-Clause"], "permissive"),
    (
        BSD_TEMPLATE.format("", ENDORSEMENT_CLAUSE),
        [ALL_RIGHTS_RESERVED, "BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_TEMPLATE.format(" The software must not be sold.", ENDORSEMENT_CLAUSE),
        [ALL_RIGHTS_RESERVED],
        "reserved",
    ),
    (GPL.format("", 3), ["GPL-3.0-or-later"], "copyleft"),
    (GPL.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    ("Released under the GPLv2.", ["GPL-2.0-only"], "copyleft"),
    (MIT, ["MIT"], "permissive"),
    ("\n".join(MIT.split("\n")[::-1]), [], "unknown"),
    (
        "a | b |\nRELEASED under the MIT  Licence. Under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC-SA 3.0.", ["CC-BY-NC-SA-3.0"], "restricted"),
    (
        "Shared under a Creative Commons Attribution 4.0 License.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    (
        "Code under Apache 2.0. Text under CC BY-SA.",
        ["Apache-2.0", "CC-BY-SA"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: (MIT OR Zlib)\nint x;",
        ["MIT", "Zlib"],
        "permissive",
    ),
    (
        f"{VERY_LONG_TEXT}\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Human rights software in another domain.", [], "none"),
]


def test_classifies_notices_by_sentence_content_and_order(spark):
    docs = create_docs_df(spark, [(i, text) for i, (text, _, _) in enumerate(CASES)])
    actual = scan_licenses(docs).orderBy("doc_id").collect()
    assert [(row.licenses, row.category) for row in actual] == [
        case[1:] for case in CASES
    ]
    assert actual[2].sentence_ids[2:5] == ["BSD_SOURCE", "UNKNOWN", "BSD_BINARY"]


def test_detects_all_corpus_licenses_without_python_udfs(spark, medium_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
    }
    licenses_df = queries.find_licenses(spark, medium_dir)
    assert not re.search("Python|Arrow", get_physical_plan(licenses_df))
    actual = collect_by_key(licenses_df, "doc_id")
    for doc in read_table_records(medium_dir, "documents"):
        expected = {
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in doc["text"]
        }
        assert set(actual[doc["doc_id"]]["licenses"]) == expected


def test_edge_case_rows_have_no_license_and_empty_input_returns_no_rows(spark):
    actual = collect_sorted_tuples(
        scan_licenses(add_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS)))
    )
    assert actual == sort_rows((doc_id, [], "none", []) for doc_id, _ in EDGE_CASE_ROWS)
    assert scan_licenses(create_docs_df(spark, [])).count() == 0
