"""Licences of documents, found by the digest of their canonical text.

A text that is a licence, and a line that names one, come in many spellings.
Case, punctuation, spacing, titles and copyright notices are normalised away and
equivalent spellings and holders' names made the same; what is left is digested and looked up
among the digests of known texts. A match is therefore exact: a licence with
another clause has another digest.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in licences, after lower-casing: pattern and replacement.
SPELLINGS = [
    (r"licence", "license"),
    (r"sub-license", "sublicense"),
    (r"non-commercial", "noncommercial"),
    (r"merchantibility", "merchantability"),
    (r"https://", "http://"),
    (r"&", " and "),
]

_NOTICE_LINE = r"^[ \t]*(?:copyright[ \t,:]*(?:\(c\)|©|\d{4}|by\b)|\(c\)[ \t]*(?:copyright\b|\d{4})|©)[^\n]*"

#: Copyright notices in lower-cased text, in the order of removal, and what stays of them: those of licences themselves,
#: which may be wrapped anywhere, and lines above a licence.
COPYRIGHTS = [
    (r"copyright\s+(?:\(c\)\s*)?[\[{<]?(?:yyyy|year)[\]}>]?\s+[\[{<]?name\s+of\s+(?:copyright\s+owner|author)[\]}>]?", ""),
    (r"copyright\s+\(c\)[\s\d,-]+free\s+software\s+foundation,\s+inc\.?,?", ""),
    # The second line of a notice, if a blank line follows and it does not begin something else.
    (
        rf"(?m)({_NOTICE_LINE})\n(?![ \t]*(?:copyright|\(c\)|©|all rights|permission|redistribution|licen[cs]|released|distributed|this |the |spdx))"
        r"[ \t]*\S[^\n]*(?=\n[ \t]*\n)",
        "$1\n",
    ),
    (rf"(?m){_NOTICE_LINE}", ""),
]

#: What else may differ between copies of a whole licence, in its canonical words: title and holders.
VARIABLE = [
    (
        r"^(?:(?:the )?(?:mit|isc|expat|0bsd|bsd zero clause|zero clause bsd|(?:[23] clause )?bsd(?: [23] clause)?(?: new or revised| simplified)?)"
        r" license (?:(?:mit|isc) )?"
        r"|apache license version 2 0 january 2004 (?:http www apache org licenses )?"
        r"|gnu (?:lesser |affero )?general public license version [23] \d+ \w+ \d{4} "
        r"|mozilla public license version 2 0 )?(?:all rights reserved )?(?=\S)",
        "",
    ),
    (r"neither the names? of (?:(?!neither the name).)+? nor the names", "neither the name of holder nor the names"),
    (r"provided by (?:(?!provided by ).)+? as is", "provided by holder as is"),
    (r"as is and (?:(?!as is and ).)+? disclaims? all", "as is and holder disclaims all"),
    (r"in no event shall (?:(?!in no event shall ).)+? be liable", "in no event shall holder be liable"),
]

#: Names of licences as notices write them.
NAMES = {
    "the MIT License": "MIT",
    "the ISC License": "ISC",
    "the Apache License, Version 2.0": "Apache-2.0",
    "the GNU General Public License, version 2": "GPL-2.0-only",
    "the GNU General Public License, version 3": "GPL-3.0-only",
    "the GNU Lesser General Public License, version 3": "LGPL-3.0-only",
    "the GNU Affero General Public License, version 3": "AGPL-3.0-only",
    "the Mozilla Public License, version 2.0": "MPL-2.0",
    "CC BY 4.0": "CC-BY-4.0",
    "CC BY-SA 4.0": "CC-BY-SA-4.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "CC BY-ND 4.0": "CC-BY-ND-4.0",
    "CC0 1.0": "CC0-1.0",
}
NOTICES = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}."]

MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

TEXTS = {
    "MIT": MIT,
    "ISC": f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}",
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_WARRANTY}",
}


def license_texts() -> list[tuple[str, str]]:
    """The name and text of each whole licence; short ones with numbered clauses also without the numbers."""
    stored = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("farebox.llm").joinpath("license_texts").iterdir()]
    bullets = [(name, re.sub(r"(?m)^\d\. ", "", text)) for name, text in stored if name.startswith("BSD-")]
    return [*TEXTS.items(), *sorted(stored), *bullets]


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, text`` for the built-in licence texts and notices."""
    notices = [(license_id, notice.format(name)) for name, license_id in NAMES.items() for notice in NOTICES]
    rows = [*license_texts(), *notices, ("all-rights-reserved", "All rights reserved.")]
    return spark.createDataFrame(rows, "license string, text string")


def canonical(text: Column) -> Column:
    """The canonical form, with the text's lines still apart."""
    text = reduce(lambda t, notice: F.regexp_replace(t, *notice), COPYRIGHTS, F.lower(text))
    text = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, text)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digest(words: Column) -> Column:
    return F.sha2(F.trim(words), 256)


def _whole_digest(text: Column) -> Column:
    """The digest of a whole canonical text, whatever its line breaks, title and holders."""
    words = F.trim(F.regexp_replace(text, r"\s+", " "))
    return _digest(reduce(lambda t, pair: F.regexp_replace(t, *pair), VARIABLE, words))


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that whole texts or single lines are equal to.

    ``known`` has ``license, text``. Returns ``id_col, line_no, digest, license``:
    one row for each text as a whole, with a null ``line_no`` and a null
    ``license`` if it is none, and one for each line, from 0, that is a known
    text. A null text counts as empty, which is no licence.
    """
    digests = (
        known.select(_whole_digest(canonical(F.col("text"))).alias("digest"), "license")
        .where(F.col("digest") != F.sha2(F.lit(""), 256))
        .groupBy("digest")
        .agg(F.min("license").alias("license"))
    )
    text = canonical(F.coalesce(F.col(text_col), F.lit("")))
    read = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), _digest(line).alias("digest")))
    all_of_it = F.array(F.struct(F.lit(None).cast("int").alias("line_no"), _whole_digest(F.col("text")).alias("digest")))
    parts = read.select("id", F.explode(F.concat(all_of_it, lines)).alias("part")).select("id", "part.*")
    return (
        parts.join(digests, "digest", "left")
        .where("line_no IS NULL OR license IS NOT NULL")
        .select(F.col("id").alias(id_col), "line_no", "digest", "license")
    )
