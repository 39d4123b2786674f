"""Own notices, inheritance from directories, and files without a licence."""

import math
import re
from collections import Counter

import pytest

from sensorium.llm import licenses

APACHE = '# Copyright 2020 Someone\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except\ncode()'
FILES = {
    "a/LICENSE": ("MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", "MIT", "a/LICENSE"),
    "a/x.py": ("code()", "MIT", "a/LICENSE"),
    "a/b/c/y.py": (None, "MIT", "a/LICENSE"),
    "a/b/own.py": (APACHE, "Apache-2.0", "a/b/own.py"),
    "a/gpl/COPYING.txt": ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "GPL-3.0", "a/gpl/COPYING.txt"),
    "a/gpl/deep/z.c": ("a driving licence is needed to drive a car on the road today", "GPL-3.0", "a/gpl/COPYING.txt"),
    "ab/n.txt": ("nothing", None, None),
    "top.txt": ("x " * 5000 + "\nLicensed under CC BY-NC 4.0.\nmore text of all kinds", "CC-BY-NC-4.0", "top.txt"),
    "by.txt": ("Licensed under CC BY 4.0.", "CC-BY-4.0", "by.txt"),
    "tag.rs": ("// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "tag.rs"),
    None: ("", None, None),
}


def test_scan(spark):
    rows = [(p, t, "x") for p, (t, *_) in FILES.items()] + [("a/x.py", "code()", "x")]
    files = spark.createDataFrame(rows, "path string, text string, license string")
    found = {r.path: (r.license, r.license_path) for r in licenses.scan_licenses(files).collect()}
    assert found == {p: tuple(want) for p, (_, *want) in FILES.items()}
    assert licenses.scan_licenses(files).count() == len(FILES)
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_licence_below_a_copyright_line(spark):
    # Made-up owners; many other notices make the words of a name rare and heavy.
    header = "Copyright 2021 Jane Anne Doe, Sample Street, Exampletown\nReleased under the MIT License.\nimport json, random, string"
    rows = [("own.py", header)] + [(f"{k}.txt", f"Copyright {1000 + k} owner{k} family{k}") for k in range(300)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string"))
    assert [(r.path, r.license) for r in found.where("license is not null").collect()] == [("own.py", "MIT")]


def test_licence_in_the_top_folder(spark):
    files = spark.createDataFrame([("LICENSE", "Released under the MIT License."), ("a/b/c", ""), ("d", "")], "path string, text string")
    assert {r.license for r in licenses.scan_licenses(files).collect()} == {"MIT"}


BSD = """Copyright (c) 2021, Someone\n\nRedistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice."""
CLOSE_VARIANTS = {
    "BSD-2-Clause": "BSD 2-Clause License\n\n" + BSD,
    "BSD-3-Clause": BSD + "\n\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse products",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999",
    "Apache-1.1": "The Apache Software License, Version 1.1",
    "CC-BY-4.0": "word " * 3000 + "and all of it is licensed under CC BY 4.0 by the people who wrote it, " + "word " * 3000,
    "ISC": "ISC License\n\nCopyright (c) 2021, Someone",
    "MIT": "Copyright Sample SA, released under the MIT License",
    None: "Licensed under the Apache License, Version 7.3",
}


def test_close_variants(spark):
    files = spark.createDataFrame([(str(name), text) for name, text in CLOSE_VARIANTS.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(files).collect()} == {str(name): name for name in CLOSE_VARIANTS}


def test_cosines_match_plain_ones(spark):
    notices = ["licensed under the apache license, version 2.0", "released under the mit license here", "gnu general public license version 2", "all about cats"]
    templates = [(name, t) for name, texts in licenses.TEMPLATES.items() for t in [*texts, f"SPDX-License-Identifier: {name}"]]

    def words(t):
        return Counter(re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", t.lower()))

    texts = Counter(w for t in [*notices, *(t for _, t in templates)] for w in words(t))

    def vector(t):
        v = {w: n * (math.log((len(notices) + 1) / texts[w]) + 5) for w, n in words(t).items()}
        return {w: x / math.sqrt(sum(y * y for y in v.values())) for w, x in v.items()}

    found = {r.notice: r for r in licenses.match_notices(spark.createDataFrame(list(enumerate(notices)), "notice int, text string")).collect()}
    assert {k: r.license for k, r in found.items()} == {0: "Apache-2.0", 1: "MIT", 2: "GPL-2.0"}
    for k, r in found.items():
        own = vector(notices[k])
        assert r.cosine == pytest.approx(max(sum(x * own.get(w, 0) for w, x in vector(t).items()) for name, t in templates if name == r.license))
