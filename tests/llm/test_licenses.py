"""Test template cosine similarity and directory license inheritance against Python references."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwise.llm.license_templates import (
    LICENSE_PASSAGES,
    ALL_RIGHTS_RESERVED,
    LicenseTemplate,
)
from reelwise.llm.licenses import UNKNOWN_LICENSE, match_templates, scan_licenses
from reelwise.runtime import create_small_dataframe
from tests.llm.building import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    count_row_occurrences,
    generate_prose,
)

MIT_FILE = f"Copyright (c) 2020 A. Person\nAll rights reserved.\n\n{LICENSE_PASSAGES['MIT'][0]}"
GPL_HEADER = """\
# frobnicate, a tool that is made up for the test
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
"""
NOTICES = {
    GPL_HEADER + generate_prose(200, seed=1): "GPL-2.0",
    "// SPDX-License-Identifier: LGPL-2.1\nint x;": "LGPL-2.1",
    f"{generate_prose(20_000, seed=2)} Released under the MIT Licence. {generate_prose(50, seed=3)}": "MIT",
    f"{generate_prose(90, seed=4)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
    "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": (
        "CC-BY-SA-3.0"
    ),
    "Released under the Eclipse Public License v2.0.": "EPL-2.0",
    "// Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Linux-syscall-note */": "GPL-2.0",
    "# SPDX-License-Identifier: Frobnicator-2.0": None,
    "Licensed under GPLv3": "GPL-3.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Copyright 2001. All rights reserved.": ALL_RIGHTS_RESERVED,
    "All rights reserved.\nLicensed under the Apache License, Version 2.0.": "Apache-2.0",
    f"/* Copyright 1999\n\n{LICENSE_PASSAGES['BSD-3-Clause'][0]} */ int x;": "BSD-3-Clause",
    "She lost her driving license at MIT last winter.": None,
    "Released under the Frobnicator License.": None,
}


def files(spark, rows):
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "file", "directory", "best"], F.lit("other")
    )
    return create_small_dataframe(
        spark, rows, "doc_id bigint, path string, text string"
    ).withColumns(extra_columns)


def test_cosine_similarity_matches_dense_reference(spark):
    rng = random.Random(0)
    terms = "a b c d e f g h".split()
    texts = [" ".join(rng.choices(terms[: 3 + n // 3], k=9)) for n in range(18)]
    templates = [LicenseTemplate(f"L{n % 4}", text) for n, text in enumerate(texts[:8])]

    def compute_tfidf(text: str) -> list[float]:
        license_freqs = [
            max(len({t.license for t in templates if term in t.text}), 1)
            for term in terms
        ]
        term_freqs = [text.count(term) for term in terms]
        weights = [
            tf and (1 + math.log(tf)) * math.log(1 + 4 / n_licenses)
            for tf, n_licenses in zip(term_freqs, license_freqs)
        ]
        return [weight / math.hypot(*weights) for weight in weights]

    passages = create_small_dataframe(
        spark, list(enumerate(texts)), "passage int, text string"
    )
    actual = sorted(match_templates(passages, templates).drop("fallback").collect())
    expected = sorted(
        (passage_id, template.license, similarity)
        for passage_id, text in enumerate(texts)
        for template in templates
        if (
            similarity := sum(
                x * y for x, y in zip(compute_tfidf(text), compute_tfidf(template.text))
            )
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-6
    )


def test_detects_notices_anywhere_in_text(spark):
    rows = [(doc_id, f"{doc_id}.txt", text) for doc_id, text in enumerate(NOTICES)]
    result = scan_licenses(files(spark, rows))
    actual = sorted(result.select("doc_id", "license", "other_licenses").collect())
    assert actual == [
        (doc_id, license_id, []) for doc_id, license_id in enumerate(NOTICES.values())
    ]


def test_reports_all_declared_licenses(spark):
    dual_licensed_text = f"Released under the MIT License. {generate_prose(90, seed=1)}\nLicensed under CC BY-NC 4.0."
    rows = [
        (
            0,
            "lib.rs",
            "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-3.0-only\nfn f();",
        ),
        (1, "notes.txt", f"All rights reserved.\n{dual_licensed_text}"),
        (2, "a/LICENSE", f"{MIT_FILE}\n\n{LICENSE_PASSAGES['ISC'][0]}"),
        (3, "a/b/main.c", "int x;"),
    ]
    result = scan_licenses(files(spark, rows)).select(
        "doc_id", "license", "other_licenses"
    )
    assert sorted(result.collect()) == [
        (0, "Apache-2.0", ["GPL-3.0", "MIT"]),
        (1, "CC-BY-NC-4.0", ["MIT"]),
        (2, "ISC", ["MIT"]),
        (3, "ISC", ["MIT"]),
    ]


def test_files_inherit_license_from_nearest_directory(spark):
    license_files = {
        "a/LICENSE": (MIT_FILE, "MIT"),
        "a/b/COPYING.txt": (GPL_HEADER, "GPL-2.0"),
        "a/b/ab/licence.md": ("Ask the author.", UNKNOWN_LICENSE),
        "b/a/LICENSE-APACHE": (LICENSE_PASSAGES["Apache-2.0"][0], "Apache-2.0"),
        "b/a/LICENSE-MIT": (LICENSE_PASSAGES["MIT"][0], "MIT"),
    }
    rng = random.Random(0)
    directories = ["/".join(rng.choices(["a", "b", "ab"], k=n % 5)) for n in range(300)]
    directories += ["a/b"] * 400
    paths = [
        f"{directory}/license_check{n}.py".lstrip("/")
        for n, directory in enumerate(directories)
    ]

    def resolve_inherited_license(path: str) -> tuple:
        candidates = [
            license_path
            for license_path in license_files
            if path.startswith(re.sub("[^/]*$", "", license_path))
        ]
        nearest = max(
            candidates, key=lambda license_path: license_path.count("/"), default=None
        )
        return (
            (license_files[nearest][1], "inherited", nearest)
            if nearest
            else (None, "none", None)
        )

    rows = [(1, path, text) for path, (text, _) in license_files.items()] + [
        (2, p, "x") for p in paths
    ]
    rows.append((3, "a/b/own.c", "Released under the ISC License."))
    expected = [
        (path, license_id, "license_file", path)
        for path, (_, license_id) in license_files.items()
    ]
    expected += [(path, *resolve_inherited_license(path)) for path in paths]
    expected.append(("a/b/own.c", "ISC", "notice", "a/b/own.c"))
    result = scan_licenses(files(spark, rows))
    assert count_row_occurrences(
        result, "path", "license", "origin", "declared_in"
    ) == Counter(expected)
    expected_other_licenses = {
        "b/a/LICENSE-APACHE": ["MIT"],
        "b/a/LICENSE-MIT": ["Apache-2.0"],
    }
    assert all(
        row.other_licenses == expected_other_licenses.get(row.declared_in, [])
        for row in result.collect()
    )


def test_edge_case_rows(spark):
    paths = ["x.txt", None, "", "/deep//./er/x", "folder/"]
    rows = [(doc_id, path, text) for doc_id, text in EDGE_CASE_ROWS for path in paths]
    license_rows = [(0, "LICENSE", MIT_FILE)] * 2
    expected = [
        (doc_id, path, None if path is None else "MIT")
        for doc_id, path, _ in rows + license_rows
    ]
    result = scan_licenses(files(spark, rows + license_rows))
    assert count_row_occurrences(result, "doc_id", "path", "license") == Counter(
        expected
    )


def test_empty_table(spark):
    assert scan_licenses(files(spark, [])).collect() == []
