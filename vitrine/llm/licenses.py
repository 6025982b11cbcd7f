"""Find texts that are a known license or license notice, by canonical digest.

Licenses are copied with other punctuation, line breaks, spellings and copyright
holders.  All of that is normalised away, then the digest of the entire text is looked
up among the digests of the known texts, normalised the same way.  Every document is
looked up as a whole, with and without its first line, which may be any title; that finds
license files.  It is also looked up by lines and by paragraphs, which finds notices and
file headers inside other texts, however their lines are broken.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Notices that name a license in one line or paragraph. Full texts are in the folder ``license_texts``.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
#: The paragraph that begins a file under a GNU license: names of the program, license, and version.
GNU_HEADER = ("{0} is free software{3} you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
              "Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
GNU_LICENSES = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
                ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3")]
GNU_PROGRAMS = ["This program", "This library", "This file"]
#: A line that names a license by its identifier; GNU licenses have three forms of it.
IDENTIFIER = "SPDX-License-Identifier: "
#: Spellings that mean the same in a license.
SPELLINGS = [("licence", "license"), ("licencing", "licensing"), ("sub license", "sublicense"), ("whilst", "while"),
             ("favour", "favor"), ("honour", "honor"), ("organisation", "organization"), ("authorisation", "authorization"),
             ("fulfil ", "fulfill "), ("judgement", "judgment"), ("non commercial", "noncommercial"), ("https", "http")]
#: Words that go on a sentence after "copyright", at whatever word its line begins; anything else is a holder or a year.
SENTENCE = ("also|and|are|disclaimers?|doctrines|holders?|if|interests?|laws?|licen[cs]es?|like|line|notices?|on|owners?|ownership|"
            "patent|permission|statements?|the (?:library|program|software)|those|treaty")
COPYRIGHT_LINE = rf"^(?:copyright (?!(?:{SENTENCE})(?: |$))|c (?:[0-9]|year |yyyy )|all rights reserved$).*"
#: Where licenses name their holder within a sentence: what comes before and after the name.
HOLDERS = [("neither the name of ", " nor the names of"), ("software is provided by ", " as is"), ("in no event shall ", " be liable")]
MAX_HOLDER = 200
#: What follows this line in a license tells how to apply it, and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: No spelling above changes the first letters of a text, so they can be compared before it is applied.
FIRST_LETTERS = 3


def plain_lines(text: Column) -> Column:
    """The text's lines in lower case without punctuation; copyright lines are empty."""
    def plain(line: Column) -> Column:
        bare = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
        return F.regexp_replace(bare, COPYRIGHT_LINE, "")
    return F.transform(F.split(F.replace(F.lower(text), F.lit("©"), F.lit("copyright ")), "\n"), plain)


def whole(lines: Column) -> Column:
    """The plain lines as one text."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def paragraphs(lines: Column) -> Column:
    """The paragraphs of more than one line, each as one text."""
    found = F.filter(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda p: F.trim(p, F.lit("\n")).contains("\n"))
    return F.transform(found, lambda p: F.replace(F.trim(p, F.lit("\n")), F.lit("\n"), F.lit(" ")))


def digest(text: Column) -> Column:
    """The digest of a plain text with its spellings made equal and without the names of holders."""
    for found, used in SPELLINGS:
        text = F.replace(text, F.lit(found), F.lit(used))
    for before, after in HOLDERS:
        text = F.regexp_replace(text, f"{before}.{{1,{MAX_HOLDER}}}?{after}", before + after)
    return F.sha2(text, 256)


def known_licenses(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """``(license, text)`` of the notices and of every ``<license>.txt`` in ``folder``, with and
    without the title in the first line and what follows the end of the terms."""
    texts = NOTICES + [(name, GNU_HEADER.format(program, title, version, mark)) for name, title, version in GNU_LICENSES
                       for program in GNU_PROGRAMS for mark in ":;"]
    for path in sorted(Path(folder or Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8").strip()
        texts += [(path.stem, IDENTIFIER + path.stem + form) for form in ("", "-only", "-or-later", "+")]
        terms, end, _ = text.partition(END_OF_TERMS)
        texts += [(path.stem, part) for whole_text in {text, terms, terms + end} for part in (whole_text, whole_text.partition("\n")[2])]
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in texts])
    return spark.range(1).select(F.explode(rows).alias("r")).select("r.*")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, license, notices)`` for every document: the license whose text the document
    is as a whole, or null, and the sorted names of the licenses that lines or paragraphs state.

    The known texts are a reference list of bounded size; only their digests are joined.
    Null, empty and unlicensed texts give null and an empty list. A text that equals two
    known licenses gets the first by name. Further columns of ``docs`` are ignored.
    """
    known = known.select(whole(plain_lines(F.col("text"))).alias("text"), "license").groupBy(
        digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"), F.min(F.left("text", F.lit(FIRST_LETTERS))).alias("start"))
    lines = docs.select("doc_id", plain_lines(F.col("text")).alias("lines"))
    # the first two units are the whole text with and without a title
    filled = F.filter("lines", lambda line: line != "")
    untitled = F.array_join(F.slice(filled, 2, F.greatest(F.size(filled), F.lit(1))), " ")
    units = lines.select("doc_id", F.posexplode(F.concat(
        F.array(whole(F.col("lines")), untitled), "lines", paragraphs(F.col("lines")))).alias("line", "text"))
    likely = units.join(known.select("start").distinct(), F.left("text", F.lit(FIRST_LETTERS)) == F.col("start"), "left_semi")
    found = likely.select("doc_id", "line", digest(F.col("text")).alias("digest")).join(known, "digest").groupBy(
        "doc_id").agg(F.min(F.when(F.col("line") < 2, F.col("license"))).alias("license"),
                      F.array_sort(F.collect_set(F.when(F.col("line") >= 2, F.col("license")))).alias("notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
