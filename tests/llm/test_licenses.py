from pathlib import Path

from vitrine.llm import licenses

MIT = (Path(licenses.__file__).parent / "license_texts" / "MIT.txt").read_text()


def test_scan_finds_whole_texts_and_notices(spark):
    altered = (MIT.replace("MIT License\n", "").replace("<year> <copyright holders>", "1999 A. Person").upper()
               .replace(",", " ,").replace('"', "'").replace(" TO DEAL", "\n * to deal").replace("SUBLICENSE", "sublicence"))
    rows = [(1, MIT, "a"), (2, altered, None), (3, MIT + " and more", None), (4, None, None), (5, "", None),
            (6, "Some text.\nreleased under the MIT licence\nmore\n  Licensed under CC BY-NC 4.0", None),
            (7, "Licensed under the Apache License, Version 2.0.", None), (8, "word " * 300_000, None), (8, "Released under the MIT License!", None),
            (9, "© 2020 Nobody\n\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = sorted((r["doc_id"], r["license"], r["notices"]) for r in licenses.scan_licenses(
        docs.filter("doc_id != 8"), licenses.known_licenses(spark)).collect())
    assert got == [(1, "MIT", []), (2, "MIT", []), (3, None, []), (4, None, []), (5, None, []),
                   (6, None, ["CC-BY-NC-4.0", "MIT"]), (7, "Apache-2.0", ["Apache-2.0"]), (9, None, [])]
    assert licenses.scan_licenses(docs.filter("doc_id = 8"), licenses.known_licenses(spark)).count() == 2
    assert licenses.scan_licenses(docs.limit(0), licenses.known_licenses(spark)).count() == 0


def test_every_full_text_is_found_with_any_holder_and_line_breaks(spark):
    texts = {path.stem: path.read_text() for path in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rows = [(name, text) for name, text in texts.items()]
    rows += [("Apache-2.0", texts["Apache-2.0"].partition("   END OF TERMS")[0]),
             ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "The Example Authors"))]
    # the company is made up for the test
    rows += [("MIT", MIT.replace("(c) <year> <copyright holders>", holder)) for holder in ("(c) Some Company", "Some Company", "© Some Company", "2020 Some Company")]
    rows += [("MIT", MIT.replace("Copyright (c) <year> <copyright holders>", "© Some Company"))]
    # lines that begin with each word in turn
    rows += [(name, "\n".join(line if "<year>" in line or "(C)" in line or "yyyy" in line else line.replace(" ", "\n") for line in texts[name].split("\n")))
             for name in ("MIT", "Apache-2.0", "GPL-3.0", "MPL-2.0")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_headers_identifiers_titles_and_holders(spark):
    texts = {path.stem: path.read_text() for path in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    apache = """# Copyright 2020 Some Company
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
    gnu = """/* Copyright (C) 2020 Some Company
 *
 * This program is free software: you can redistribute it and/or modify it
 * under the terms of the GNU General Public License as published by the Free
 * Software Foundation, either version 3 of the License, or (at your option)
 * any later version.
 */
int main;"""
    mit = MIT.partition("\n")[2]
    bsd = texts["BSD-3-Clause"]
    named = bsd.replace("the copyright holder nor", "Some Company, Inc. nor").replace("<organization>", "Some Company")
    assert named != bsd
    rows = [(apache, None, ["Apache-2.0"]), (gnu, None, ["GPL-3.0"]), ("x\n// SPDX-License-Identifier: MIT\ny", None, ["MIT"]),
            ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0", ["GPL-2.0"]), ("The MIT License (MIT)\n" + mit, "MIT", []),
            (named, "BSD-3-Clause", []), ("Neither the name of the ship nor the names of\nits sailors", None, []), ("\n\n \n", None, [])]
    docs = spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    # a license file may also hold a paragraph that is a notice
    assert [got[i] for i in range(len(rows))] == [row[1:] for row in rows]
