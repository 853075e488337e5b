"""Repeated lines against brute force, and licences over a small tree of files."""

from __future__ import annotations

import random

from weblens.llm.licenses import match_notices, scan_licenses
from weblens.llm.lines import remove_repeated_lines


def without_repeats(rows):
    seen = set()
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\n\x0b\x0c\r")]
        gone = set()
        for k in range(len(filled) - 2):
            window = tuple(lines[i].strip(" \t\n\x0b\x0c\r") for i in filled[k : k + 3])
            if window in seen:
                gone.update(filled[k : k + 3])
            seen.add(window)
        yield doc_id, len(lines), len(gone), "\n".join(line for i, line in enumerate(lines) if i not in gone)


def test_repeated_lines_match_brute_force(spark, texts):
    rng = random.Random(4)
    rows = list(enumerate(texts))
    rows += [(100 + i, "\n".join(rng.choice(["a", "b", " a", "c\r", "", "d"]) for _ in range(rng.randint(1, 12)))) for i in range(80)]
    rows += [(None, "a\nb\na\nb\nc\nx\ny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {tuple(row) for row in remove_repeated_lines(docs).collect()} == set(without_repeats(rows))
    assert remove_repeated_lines(docs.union(docs)).count() == 2 * len(rows)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_licenses_pass_down_the_folders(spark):
    gpl = "Plain words.\nThis work is licensed under the GNU General Public License, version 3.\nMore."
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a/x.txt", "no notice"),
        ("a/b/COPYING.md", gpl),
        ("a/b/x.txt", None),
        ("a/b/c/x.txt", "we have no licence to kill"),
        ("a/b/c/y.txt", "// Licensed under the Apache License, Version 2.0"),
        ("a/b/c/y.txt", "// Licensed under the Apache License, Version 2.0"),
        ("ab/x.txt", ""),
        (None, gpl),
    ]
    found = {row.path: (row.license, row.inherited_from) for row in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("MIT", None),
        "a/x.txt": ("MIT", ""),
        "a/b/COPYING.md": ("GPL-3.0", None),
        "a/b/x.txt": ("GPL-3.0", "a/b"),
        "a/b/c/x.txt": ("GPL-3.0", "a/b"),
        "a/b/c/y.txt": ("Apache-2.0", None),
        "ab/x.txt": ("MIT", ""),
        None: (None, None),
    }
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_notices_are_found_whatever_stands_around_them(spark):
    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    mit = 'to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software'
    lesser = "under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of"
    wanted = {
        apache: "Apache-2.0",
        "word " * 500 + apache + " word" * 500: "Apache-2.0",
        "This tool is small. Released under the MIT License. Have fun with it.": "MIT",
        f"Permission is hereby granted, free of charge, {mit} without restriction": "MIT",
        "# SPDX-License-Identifier: MIT": "MIT",
        f"{apache}\nBundled parts are released under the MIT License.": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "# SPDX-License-Identifier: Zlib": None,
        "licensed under the GNU General Public License, version 2": "GPL-2.0",
        "licensed under the GNU General Public License, version 4": None,
        "licensed under the GNU General Public License": "GPL",
        "This file is not licensed under the MIT License.": None,
        "It is no longer under the GNU General Public License, version 2, but released under the MIT License.": "MIT",
        f"/* you can redistribute it {lesser} the License": "LGPL-2.1",
        "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
    }
    files = spark.createDataFrame([(text, text) for text in wanted], "path string, text string")
    found = {row.path: row.license for row in match_notices(files).collect()}
    assert {text: found.get(text) for text in wanted} == wanted
