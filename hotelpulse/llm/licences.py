"""Licence scan by canonical digests.

A licence or notice is recognised as a whole text.  Case, punctuation, white space, copyright
statements and equivalent spellings are normalised away; the digest of what is left is looked
up among the digests of known texts by a hash join.  A document is looked up as a whole, and
so is each of its lines and paragraphs, since most notices stand inside other text.

`licence_texts` holds the full texts.  They are known as a whole, with and without their title,
and by each longer paragraph that no other licence has.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.llm.columns import text_or_empty

#: Spellings that licence matching treats as equal, from longest to shortest phrase.
EQUIVALENT = {
    "creative commons attribution noncommercial": "cc by nc",
    "creative commons attribution sharealike": "cc by sa",
    "creative commons attribution": "cc by",
    "general public licence": "gpl",
    "version": "v",
    "noncommercial": "non commercial",
    "sublicence": "sub licence",
    "copyright holder": "copyright owner",
    "this work is licenced": "licenced",
    "released under": "licenced under",
    "distributed under": "licenced under",
}

TEXTS = Path(__file__).parent / "licence_texts"
#: Paragraphs of full texts with fewer words say too little to stand for a licence.
MIN_PARAGRAPH_WORDS = 12
#: A copyright statement: to the end of its line, or to a notice that follows on the same line.
COPYRIGHT = (
    r"(?m)^[^\p{L}\n]*(?:copyright\b(?!\s+(?:notice|holder|owner|law|licen|statement|interest|disclaimer))|\(c\)(?=\s*\d{4})|©)"
    r"[^\n]*?(?=\b(?:licen[cs]ed|released|distributed) under\b|\bthis (?:work|program|source code form) is\b|\bpermission (?:to|is)\b|$)"
)
RIGHTS = r"(?m)^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$"

#: Short notices in common use, by licence identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the terms of the MIT License."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL v3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the 3-Clause BSD License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
}


def canonical(text: Column) -> Column:
    """Lower-case words of a text without its copyright statements, equivalent spellings made one."""
    lines = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT, " "), RIGHTS, " ")
    words = F.trim(F.regexp_replace(F.regexp_replace(lines, r"licens(?=e|ing)", "licenc"), r"[^\p{L}\p{N}]++", " "))
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for spelling, form in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {form} "))
    return F.trim(words)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null if no word is left."""
    words = canonical(text)
    return F.when(words != "", F.sha2(words.cast("binary"), 256))


def known_notices(spark: SparkSession) -> DataFrame:
    """(digest, licence) of the notices and full texts of this package; what several licences share stands for none."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        title, *paragraphs = re.split(r"\n\s*\n", text)
        whole = [text, text[len(title) :]]
        rows += [(path.stem, part) for part in [*whole, *(p for p in paragraphs if len(p.split()) >= MIN_PARAGRAPH_WORDS)]]
    digests = spark.createDataFrame(rows, "licence string, notice string").select(digest(F.col("notice")).alias("digest"), "licence")
    one = digests.where("digest IS NOT NULL").groupBy("digest").agg(F.collect_set("licence").alias("licences")).where(F.size("licences") == 1)
    return one.select("digest", F.col("licences")[0].alias("licence"))


def licence_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document and licence found in it: (doc_id, licence, n_places, whole_document).

    `known` has the columns `digest` and `licence`.  Null and empty texts match nothing.
    """
    text = text_or_empty()
    units = F.array_distinct(F.concat(F.array(text), F.split(text, r"\n"), F.split(text, r"\n\s*\n")))
    #: Only texts that speak of a licence, of permission or of warranty can be notices.
    likely = F.filter(units, lambda u: u.rlike(r"(?i)licen[cs]|permi(?:ssion|tted)|copyright|warrant"))
    places = docs.select("doc_id", F.xxhash64(text).alias("whole"), F.explode(likely).alias("unit"))
    found = places.select("doc_id", digest(F.col("unit")).alias("digest"), (F.xxhash64("unit") == F.col("whole")).alias("is_whole"))
    by_doc = found.join(known, "digest").groupBy("doc_id", "licence")
    return by_doc.agg(F.count("*").alias("n_places"), F.max("is_whole").alias("whole_document"))
