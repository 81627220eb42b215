"""Licences of documents, found by digests of canonical text.

Texts that differ only in case, punctuation, spacing, line breaks, copyright
lines and equivalent spellings have one canonical form.  A document that is a
known licence is found by joining on the digest of its whole text; notices that
name a licence are found by the digests of single lines.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.llm.rows import column
from crashgrid.session import materialize

# Usual one-line notices and the licence that each names.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "SPDX-License-Identifier: MIT": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
    "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "proprietary",
}

# Spellings that count as equal: a pattern within lower-case words and what stands for it.
SPELLINGS = [("licenc", "licens"), (r"isation", "ization"), (r"ise(d|s)?\b", "ize$1"), (r"our(s|ed|able)?\b", "or$1"),
             (r"ogue(s)?\b", "og$1"), ("dgement", "dgment"), ("fulfill", "fulfil")]

TITLE_WORDS = 8  # of a line that names a licence, at most
_COPYRIGHT_LINE = r"^\W*(?:copyright\b\W*(?:\(c\)|©|\d{4}|<)|\(c\)\s*\d{4}|©)"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without those that are empty then or state a copyright."""

    def canonical(line: Column) -> Column:
        # Quotes, hyphens and the like vanish; other signs part words.
        words = F.regexp_replace(F.regexp_replace(line, "[-'\"`’‘“”]+", ""), r"[^\p{L}\p{N}]+", " ")
        for pattern, usual in SPELLINGS:
            words = F.regexp_replace(words, pattern, usual)
        return F.trim(words)

    lines = F.filter(F.split(F.lower(text), r"\R"), lambda line: ~F.rlike(line, F.lit(_COPYRIGHT_LINE)))
    return F.filter(F.transform(lines, canonical), lambda line: line != "")


def body_digest(lines: Column) -> Column:
    """Digest of a text's canonical ``lines``; null if nothing is left.

    A title in front and the party that lends its name in "neither the name of
    ... nor" say nothing about the terms, and are left out.
    """
    title = F.get(lines, F.lit(0))
    titled = (F.size(F.split(title, " ")) <= TITLE_WORDS) & F.rlike(title, F.lit(r"\blicens|\bbsd\b"))
    body = F.array_join(F.when(titled, F.slice(lines, 2, F.size(lines))).otherwise(lines), " ")
    party = F.regexp_replace(body, r"\bneither the name of .{1,200}? nor\b", "neither the name of nor")
    return F.when(body != "", F.sha2(F.when(F.contains(body, F.lit("neither the name of")), party).otherwise(body), 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)``: the whole licence texts that come with this module.

    Other wordings in use of the same licence are in files named with ``_`` and a number.
    """
    rows = [(f.name.removesuffix(".txt").partition("_")[0], f.read_text("utf-8")) for f in (files(__package__) / "licence_texts").iterdir()]
    return spark.createDataFrame(sorted(rows), "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame, notices: dict[str, str] = NOTICES, text: str = "text",
                  name: str = "licences", carry: list[str] | None = None) -> DataFrame:
    """Add struct ``name`` with the licences of each document.

    ``whole``: the licence in ``known`` (``licence``, ``text``) that the whole
    document is, else null; of licences with equal canonical texts the first by
    name.  ``notices``: licences named by single lines, sorted.  Null and empty
    texts, and those of copyright lines alone, have neither.
    """
    kept = docs.columns if carry is None else carry
    # Stored, so that Spark sees the table's size and broadcasts it only while it is small.
    licences = materialize(known.select(body_digest(canonical_lines(F.col("text"))).alias("of_digest"), "licence").dropna().groupBy(
        "of_digest").agg(F.min("licence").alias("licence")))
    spark = docs.sparkSession
    lines = spark.createDataFrame(list(notices.items()), "notice string, licence string").select(
        canonical_lines(F.col("notice"))[0].alias("line"), "licence").dropna().distinct()
    named = F.create_map(*(F.lit(v) for row in lines.collect() for v in row))
    rows = docs.select(*map(column, kept), canonical_lines(column(text)).alias("canonical lines"))
    rows = rows.select(*map(column, kept), body_digest(column("canonical lines")).alias("canonical digest"), F.array_sort(F.array_distinct(
        F.filter(F.transform(column("canonical lines"), lambda line: F.try_element_at(named, line)), lambda x: x.isNotNull()))).alias("canonical notices"))
    found = rows.join(licences, rows["canonical digest"] == licences["of_digest"], "left")
    return found.select(*(rows[c] for c in kept), F.struct(
        licences["licence"].alias("whole"), F.coalesce(rows["canonical notices"], F.array().cast("array<string>")).alias("notices")).alias(name))
