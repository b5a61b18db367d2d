"""Finding licence texts and notices in documents by the digest of their canonical form.

Spelling, case, punctuation and copyright lines differ between copies of a licence, so
texts are brought to a canonical form first. Equal digests then mean the same licence,
and one hash join compares every document, and every line, with all known licences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual notices: licence identifier and wording.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    # the whole text of the ISC licence
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
     'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
     "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
     "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
     "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
     "USE OR PERFORMANCE OF THIS SOFTWARE."),
]

#: Headings that may stand above a licence whose text has none of its own.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
}
#: What follows this line tells how to apply a licence, and is often left out.
END = "END OF TERMS AND CONDITIONS"

#: Lines that name the owner. Other lines of a licence can start with the same words,
#: depending on where they are wrapped.
OWNER = (
    r"(?m)^\W*(?:copyright\b(?!\W+(?:holders?|notices?|lines?|disclaimer|interest|laws?|doctrines|ownership|resulting|and"
    r"|owners?|licen[sc]es?|patent|statement|on|also|like|permission|those|treaty|are|if|or|of|the (?:software|library|program))\b)"
    r"|\(c\)(?!\W+(?:under|the licenses|representations|you)\b)|©|all rights reserved\W*$).*$"
)

#: Spellings that mean the same, between spaces: pattern and canonical form.
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("copyright holder", "copyright owner"), ("version ([0-9]+) 0", "version $1"), ("and or", "or"),
]


def canonical(text: Column) -> Column:
    """A text in lower case without copyright lines, punctuation and spelling variants."""
    text = F.regexp_replace(F.lower(text), OWNER, " ")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for pattern, form in EQUIVALENT:
        text = F.regexp_replace(text, f" {pattern}(?= )", f" {form}")
    return F.trim(F.regexp_replace(text, " +", " "))


def whole_texts() -> Iterator[tuple[str, str]]:
    """(licence, text) of the licences in ``licence_texts``, in each of their usual forms."""
    for file in files("strata.llm").joinpath("licence_texts").iterdir():
        licence = file.name.removesuffix(".txt").split("_")[0]
        text = file.read_text(encoding="utf-8")
        forms = {text, text.replace("https://", "http://"), text.replace("http://", "https://")}
        if licence in HEADINGS:
            forms.add(re.sub(r"(?m)^\s*\d\. ", "", text))
            forms |= {f"{heading}\n{form}" for heading in HEADINGS[licence] for form in forms}
        forms |= {form[: form.index(END) + k] for form in forms if END in form for k in (0, len(END))}
        yield from ((licence, form) for form in sorted(forms))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the notices above and of whole licences."""
    return spark.createDataFrame([*NOTICES, *whole_texts()], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, licences, whole) for each document.

    ``licences`` lists, sorted, the known licences that the document or one of its lines
    equals in canonical form; ``whole`` says whether the entire document is one. NULL, empty
    and unlicensed texts get an empty list. ``known`` is a curated list (``licence``,
    ``text``); entries without words are ignored.
    """
    digest = F.sha2(canonical(F.col("part")), 256).alias("digest")
    listed = known.withColumn("part", F.col("text")).where(canonical(F.col("part")) != "")
    listed = listed.select("licence", digest).distinct()
    lines = F.split("text", r"\n")
    parts = docs.select(
        F.col(id_column).alias("_id"),
        F.explode(F.array_append(F.transform(lines, lambda x: F.struct(x.alias("part"), F.lit(False).alias("whole"))),
                                 F.struct(F.col("text").alias("part"), F.lit(True).alias("whole")))).alias("p"),
    ).select("_id", "p.*")
    found = (
        parts.select("_id", "whole", digest)
        .join(listed, "digest")
        .groupBy("_id")
        .agg(F.sort_array(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole"))
    )
    return docs.select(id_column).join(found, docs[id_column] == found["_id"], "left").select(
        id_column, F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("whole", F.lit(False)).alias("whole"),
    )
