"""Recognise licence texts and notices by the digest of their canonical form.

Case, punctuation, titles, copyright lines and equivalent spellings differ between copies of the
same licence; once they are normalised, one hash join of entire texts finds every copy.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short licences without their copyright lines, and usual one-line notices, by SPDX id; longer ones are files.
AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
         "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
         "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
         "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR "
         "THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
       "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
       "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
       "conditions: The above copyright notice and this permission notice shall be included in all copies or "
       "substantial portions of the Software. " + AS_IS)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_DISCLAIMER = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS "
                  "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE "
                  "AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
                  "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
                  "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE "
                  "OF THIS SOFTWARE.")
KNOWN = (
    ("MIT", MIT),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. "
            + ISC_DISCLAIMER),
    ("0BSD", f"{ISC_GRANT}. {ISC_DISCLAIMER}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)
#: Spellings that licences treat as equal, after case and punctuation are normalised.
EQUIVALENT = (("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"),
              ("non infringement", "noninfringement"), ("merchantibility", "merchantability"),
              ("copyright owner", "copyright holder"), ("copyright holders", "copyright holder"), ("https", "http"), ("and or", "or"), ("per cent", "percent"))
#: A notice names a year, a sign or a placeholder; a sentence of a licence may also wrap before "copyright".
COPYRIGHT_LINE = (r"(?im)^[^\p{L}\p{N}\n]*(copyright[ \t:,]*(\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*(copyright|\d{4}|[<\[{]))[^\n]*$"
                  r"|^\W*+all rights reserved\W*$")
#: Names of short licences, where the text itself follows.
TITLE = (r"^((the|mit|expat|isc|0bsd|bsd|new|original|modified|revised|simplified|free|zero|two|three|[0-3]|clause|license) )++"
         r"(?=permission (is hereby granted|to use) |redistribution and use )")


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright lines; lines stay lines."""
    return F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")


def digest(lines: Column) -> Column:
    """Digest of canonical text, whatever its line breaks, title and spelling; null if nothing is left."""
    flat = F.trim(F.regexp_replace(lines, r"\s+", " "))
    for spelling, usual in EQUIVALENT:
        flat = F.replace(flat, F.lit(spelling), F.lit(usual))
    flat = F.regexp_replace(flat, TITLE, "")
    return F.when(flat != "", F.sha2(flat, 256))


def published() -> list[tuple[str, str]]:
    """(licence, text) of the files in ``licence_texts``, in the forms in which copies are common.

    Long licences also go round without what follows their terms, and BSD conditions without numbers.
    """
    found = []
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").partition("_")[0], file.read_text("utf-8")
        terms = re.match(r".*\n *END OF TERMS AND CONDITIONS", text, re.DOTALL)
        forms = [text] + ([terms[0], terms[0].rpartition("\n")[0]] if terms else [])
        found += [(name, form) for form in [*forms, *[re.sub(r"(?m)^\d\. ", "", text)] * name.startswith("BSD")]]
    return found


def known_licences(spark: SparkSession, texts: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """(digest, licence) of each of ``texts`` and of the published whole texts."""
    known = spark.createDataFrame([*texts, *published()], "licence string, text string")
    return known.select(digest(canonical(F.col("text"))).alias("digest"), "licence").dropna().distinct()


def find_licences(docs: DataFrame, known: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, whole_text (licence or null), notices (array, sorted).

    ``whole_text`` is the licence whose entire text the document is; ``notices`` are those
    that it has as one of its lines. Null and empty texts have neither. ``known`` goes to every
    task as one map, so each document is judged where it is read and nothing is shuffled.
    """
    by_digest = known.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.array_sort(F.collect_set("licence")).alias("licences"))
    lookup = by_digest.agg(F.map_from_entries(F.collect_list(F.struct("digest", "licences"))).alias("_known"))
    texts = docs.select(F.col(id).alias(id), canonical(F.col(text)).alias("_lines"))
    # The whole text's digest is taken apart from those of its lines, so once for each document.
    digests = texts.select(id, digest(F.col("_lines")).alias("_whole"), F.transform(F.split("_lines", "\n"), digest).alias("_lines"))
    licences = lambda key: F.try_element_at("_known", key)
    units = F.array_distinct(F.array_compact(F.concat(F.array("_whole"), F.coalesce("_lines", F.array().cast("array<string>")))))
    return digests.crossJoin(F.broadcast(lookup)).select(
        id, F.array_min(licences(F.col("_whole"))).alias("whole_text"),
        F.array_sort(F.array_distinct(F.flatten(F.array_compact(F.transform(units, licences))))).alias("notices"))
