import re

import pytest

from caligus.llm import licenses
from caligus.llm.licence_texts import FULL_TEXTS

FULL = dict(FULL_TEXTS)


def commented(text: str) -> str:
    return "\n".join(" * " + line for line in text.splitlines())


# Made-up files; those whose names hold a licence are expected to be given it.
FILES = {
    **{f"{name}/LICENSE": ("Copyright (c) 2021 A. Person\n\n" + text, name) for name, text in FULL.items()},
    "EPL-2.0/LICENSE.md": ("Eclipse Public License - v 2.0\n\nThe accompanying program is provided under the terms of this agreement.", "EPL-2.0"),
    "GPL-2.0/COPYING": ("          GNU GENERAL PUBLIC LICENSE\n             Version 2, June 1991\n\n Everyone may copy this document.", "GPL-2.0"),
    "src/wrapped.py": ("# This work is licensed under the GNU General Public License,\n# version 2\n#\nx = 1", "GPL-2.0"),
    "src/header.c": ("/*\n * Copyright 2020 B. Person\n" + commented(FULL["BSD-2-Clause"]) + "\n */\nint main() { return 0; }", "BSD-2-Clause"),
    "MIT/deep/er/a.py": ("x = 1", "MIT"),
    "MIT/licenses.py": ("x = 2", "MIT"),
    "other/licenses.py": ("Released under the MIT License.", "MIT"),
    "other/b.py": ("Nothing is said here about the terms of use.", None),
    "other/c.py": (None, None),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(path, text, "own", "own", "own") for path, (text, _) in FILES.items()]
    files = spark.createDataFrame(rows, "path string, text string, inherited string, folder string, row string")
    return {r.path: r for r in licenses.scan_licences(files).collect()}


def test_licences_of_files(found):
    assert {path: r.license for path, r in found.items()} == {path: name for path, (_, name) in FILES.items()}
    assert found["MIT/deep/er/a.py"].licence_file == found["MIT/licenses.py"].licence_file == "MIT/LICENSE"
    assert {(r.inherited, r.folder, r.row) for r in found.values()} == {("own", "own", "own")}


def test_names_of_licence_files():
    names = {"LICENSE": True, "a/COPYING.LESSER": True, "a/LICENSE-2.0.txt": True, "UNLICENSE": True, "NOTICE.md": True,
             "licenses.py": False, "a/license_check.js": False, "LICENSE/a.c": False, "unnoticed.txt": False}
    assert {n: bool(re.search(licenses.LICENCE_FILE, n)) for n in names} == names
