"""Licence texts recognised by digest.

A text and every known licence are reduced to the same plain form: lower case, one spelling for
words that licences spell differently, no punctuation, and no copyright lines. Equal forms have
equal digests, so a hash join of whole texts with the known ones finds the licence. A line of a
text is looked up in the same way, since many documents state their licence in a line of its own.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlbase.llm.text import slices, texts_of

# Words that licence texts spell differently, and the spelling compared.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled",
    "catalogue": "catalog", "centre": "center", "emphasised": "emphasized", "favour": "favor",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "licenced": "licensed",
    "licences": "licenses", "maximise": "maximize", "merchantibility": "merchantability",
    "modelled": "modeled", "modelling": "modeling", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
}

_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
          "granted")
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

# Identifiers and texts of short licences; longer ones are in the folder licence_texts.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.

{_ISC_WARRANTY}"""),
    ("0BSD", f"{_GRANT}.\n\n{_ISC_WARRANTY}"),
]

RESERVED = "All-Rights-Reserved"
_TEXTS = Path(__file__).with_name("licence_texts")


def _bsd_texts(text: str) -> list[tuple[str, str]]:
    """The BSD licences of three and two clauses, of the university and of other holders, numbered or not."""
    general = (text.replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT HOLDER OR")
               .replace("name of the University", "name of the copyright holder"))
    found = []
    for three in (text, general, general.replace("HOLDER OR", "OWNER OR")):
        two = re.sub(r"(?ms)^3\. .*?\n\n", "\n", three)
        for name, whole in (("BSD-3-Clause", three), ("BSD-2-Clause", two)):
            found += [(name, whole), (name, re.sub(r"(?m)^\d\. ", "", whole))]
    return found


def _notices() -> list[tuple[str, str]]:
    """The lines by which documents name a licence, for every version of it."""
    names = [("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"),
             ("BSD-3-Clause", "BSD 3-Clause License"), ("CC0-1.0", "CC0 1.0")]
    families = [("Apache", "Apache License", "Apache", ("2.0",)), ("MPL", "Mozilla Public License", "MPL", ("1.1", "2.0")),
                ("GPL", "GNU General Public License", "GPL", ("1.0", "2.0", "3.0")),
                ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3.0")),
                ("LGPL", "GNU Library General Public License", "LGPL", ("2.0",)),
                ("AGPL", "GNU Affero General Public License", "AGPL", ("3.0",)),
                ("GFDL", "GNU Free Documentation License", "GFDL", ("1.1", "1.2", "1.3"))]
    for family, long, short, versions in families:
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                names += [(f"{family}-{version}", f"{name}{sign}{number}") for name in (long, short) for sign in (" version ", " v", " ", "v")]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        names += [(f"CC-{kind}-{version}", f"CC {kind} {version}") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]
    starts = ("Licensed under", "Released under", "This work is licensed under", "This software is licensed under")
    return [(licence, f"{start} {the}{name}") for licence, name in names for start in starts for the in ("", "the ")]


def all_known() -> list[tuple[str, str]]:
    """Identifiers and texts of all licences and notices known."""
    files = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(_TEXTS.glob("*.txt"))]
    return KNOWN + files + _bsd_texts(dict(files)["BSD-3-Clause"]) + _notices()


_COPYRIGHT = re.compile(r"\W*(?:copyright\b.*(?:\d{4}|\(c\)|©|<|\[)|\(c\)|©|all rights reserved\W*$)")
_RESERVED = re.compile(r"(?:.*(?:copyright|\(c\)|©).*)?\W*\ball rights reserved\W*$")
_WORD = re.compile(r"[^\W_]+")
_TITLES = {("mit", "license"), ("the", "mit", "license"), ("isc", "license"), ("the", "mit", "license", "mit")}


def _plain_lines(text: str) -> list[str]:
    """The plain form of each line that isn't empty, a title or a copyright line."""
    found = []
    for line in text.casefold().splitlines():
        if ("c" in line or "©" in line or "rights" in line) and _COPYRIGHT.match(line):
            continue
        words = _WORD.findall(line)
        if words and tuple(words) not in _TITLES:
            found.append(" ".join(map(SPELLINGS.get, words, words)))
    return found


def digest(plain: str) -> str:
    return hashlib.sha256(plain.encode("utf-8", "replace")).hexdigest()


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(digest, licence)`` of the given licence texts, by default all known; of texts with the same plain form the first name counts."""
    rows = {digest(" ".join(_plain_lines(text))): name for name, text in reversed(texts or all_known())}
    rows[digest("all rights reserved")] = RESERVED
    return spark.createDataFrame(list(rows.items()), "digest string, licence string")


def digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, line_digests)`` for every row, from its whole text.

    Only lines with ``licens`` or ``under`` are looked up by themselves, as each notice has one,
    and those that reserve all rights. A text without words has no digest.
    """
    def run(batches):
        for batch in slices(batches):
            whole, lines = [], []
            for text in texts_of(batch):
                plain = _plain_lines(text)
                whole.append(digest(" ".join(plain)) if plain else None)
                stated = {line for line in plain if "licens" in line or "under" in line}
                folded = text.casefold()
                if "all rights reserved" in folded and any(map(_RESERVED.match, folded.splitlines())):
                    stated.add("all rights reserved")
                lines.append(sorted(map(digest, stated)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(whole, pa.string()), pa.array(lines, pa.list_(pa.string()))],
                                             ["doc_id", "digest", "line_digests"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, digest string, line_digests array<string>"))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, digest, licence, notices)`` for every row of ``(doc_id, text)``.

    ``licence`` names the known licence that the whole text is, or is null. ``notices`` lists, in
    order and once each, the licences that lines of the text state; it is empty where none does.
    ``known`` is a list of licences, not of documents, and Spark may broadcast it.
    """
    found = digests(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    stated = (found.select("row", F.explode("line_digests").alias("digest")).join(known, "digest")
              .groupBy("row").agg(F.sort_array(F.collect_set("licence")).alias("notices")))
    return (found.join(known, "digest", "left").join(stated, "row", "left")
            .select("doc_id", "digest", "licence",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
