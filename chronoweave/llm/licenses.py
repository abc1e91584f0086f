"""License scan by canonical digest: whole texts are normalised, hashed, and looked up by an equi-join.

Case, punctuation, copyright lines and spellings that mean the same don't count.  A text is looked up as a whole,
and so is each of its paragraphs, lines and sentences, since notices stand inside other text.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.common import per_text, saved, table

#: Spellings that count as the same word, as license matching guidelines list them.
EQUIVALENT = {
    "sub license": "sublicense", "non commercial": "noncommercial",
    "copyright owner": "copyright holder", "per cent": "percent", "whilst": "while", "acknowledgement": "acknowledgment",
    "favour": "favor", "organisation": "organization", "version": "v", "released": "licensed",
}

#: Notices by the identifier of their license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This work is licensed under the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]

#: Digests of whole license texts by identifier, some with and without their title; copyright lines do not count.
TEXTS = [
    ("Apache-2.0", "3a347e17018701c6bf925412aa47a402dc50b4c10720ab8f075aef8ae3cf4c34"),
    ("Artistic-1.0-Perl", "4830b8c89ffe1c2d5a0734390441c41e05f2ab57847fd3e8612e425d9af2c2fe"),
    ("BSD-2-Clause", "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30"),
    ("BSD-2-Clause", "447686a56472ea2e9713ca89034ee666e6646bd1a33eba38690cb875708663e2"),
    ("BSD-3-Clause", "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2"),
    ("BSD-3-Clause", "cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15"),
    ("BSD-3-Clause-UC", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("CC0-1.0", "92f195ae84ff559b03177551e6c1166f57d3cc30f5a7d806b4039e24906bd8de"),
    ("GFDL-1.2", "ce8d1d5d92a45113bed41f0635d99188d581fffb8a11cb045155cd6c60726c91"),
    ("GFDL-1.3", "6486efef6a273153f36150c9ae9c50647390b7147e04af31b45ea9300a4098f4"),
    ("GPL-1.0", "b4583e68db0c858fa1b9028c689e3bddd78f836f274e963327fa158ec729531d"),
    ("GPL-2.0", "8ceef37851021afc07e4d5138e4c1c58b285e876796ca1a6cfa5eaa9ffaea599"),
    ("GPL-3.0", "2e612608ea832ee76a456a3d318fad026dd43b6c920b5b89e09f8db2de1ca5af"),
    ("ISC", "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a"),
    ("ISC", "f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee"),
    ("LGPL-2.0", "11fb1942eb444d5e60108d196f7061bc0f32022a68b157d0b633ff25740ce05f"),
    ("LGPL-2.1", "fd9d672fc2efc942276c84444b50f636280b7879614190a6d26d7d5ca3ec8d43"),
    ("LGPL-3.0", "99c1a85dc9c673acfd6a330c4a68bd319185c3d6b8f4888157bf159e2ee60285"),
    ("MIT", "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c"),
    ("MIT", "35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164"),
    ("MIT", "6ad3654379e72bbdf8478d5c90fb1e2525aba033fbe675e0ef2248aac67c0f6f"),
    ("MIT", "6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127"),
    ("MPL-1.1", "e07520df8f366428ff9a17209c600b877d1200b36bd96b181a3dbbca3bf574e7"),
    ("MPL-2.0", "6d59bdf00c77e3fdb2ab7ec1adc841fd8799df8b0b0c53aed5a5baff5938971d"),
]

#: Known digests sent to every task, at most; a longer list is joined by a shuffle.
BROADCAST_DIGESTS = 200_000

#: Lines that name an owner or claim all rights; a wrapped line that happens to begin with "copyright notice" is none.
_COPYRIGHT = re.compile(r"^\W*(?:(?:copyright\W*(?:\(c\)|©|\d{4}|yyyy|year\b|by\b)|\(c\)|©).*|all rights reserved\W*)$", re.MULTILINE)
_WORD = re.compile(r"[^\W_]+")
#: Between two sentences of a line.
_SENTENCE = re.compile(r"(?<=[.!?;:])\s+")
_SPELLING = re.compile(rf"\b({'|'.join(sorted(EQUIVALENT, key=len, reverse=True))})\b")


def canonical(text: str) -> str:
    """A text without copyright lines, as lower-case words between single spaces, equivalent spellings made one."""
    words = " ".join(_WORD.findall(_COPYRIGHT.sub(" ", text.lower()))).replace("licenc", "licens")
    return _SPELLING.sub(lambda found: EQUIVALENT[found[0]], words)


def digest(text: str) -> str | None:
    """The SHA-256 of the canonical text; None for texts without a word."""
    words = canonical(text)
    return hashlib.sha256(words.encode("utf-8", "surrogatepass")).hexdigest() if words else None


def text_parts(text: str) -> list[tuple[str, int, str]]:
    """(kind, position, content) of the parts of a text: its lines, the sentences of lines with several, its paragraphs of several lines, and itself if it has several paragraphs."""
    paragraphs, lines = re.split(r"\n\s*\n", text), text.split("\n")
    sentences = [found for line in lines for found in [_SENTENCE.split(line)] if len(found) > 1]
    return [("line", i, line) for i, line in enumerate(lines)] + [("sentence", i, x) for i, x in enumerate(chain.from_iterable(sentences))] + \
        [("paragraph", i, p) for i, p in enumerate(paragraphs) if "\n" in p.strip()] + [("text", 0, text)] * (len(paragraphs) > 1)


def part_digests(text: Column) -> Column:
    """Column: an array of part, position and digest for every part of a text that has a word."""
    kind = pa.struct([("part", pa.string()), ("position", pa.int64()), ("digest", pa.string())])

    def make():
        def of(text: str | None) -> list[dict]:
            found = ((part, i, digest(content)) for part, i, content in text_parts(text or ""))
            return [{"part": part, "position": i, "digest": d} for part, i, d in found if d]

        return lambda texts: pa.array([of(t) for t in texts], pa.list_(kind))

    return per_text(make, "array<struct<part: string, position: long, digest: string>>")(text)


def known_licenses(spark: SparkSession, more: list[tuple[str, str]] = ()) -> DataFrame:
    """(license_id, digest) of ``TEXTS``, of ``NOTICES``, and of ``more`` texts given as pairs of identifier and text."""
    return spark.createDataFrame(TEXTS + [(name, digest(text)) for name, text in [*NOTICES, *more]], "license_id string, digest string")


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license_id, part, position) for every part of a text that is a known license.

    part is sentence, line, paragraph (parted by empty lines) or text; position counts parts of a kind from 0.  A
    part that is one smaller part is reported as that only.  Null and empty texts match nothing; repeated rows are reported
    each.
    """
    found, known = docs.select("doc_id", F.inline(part_digests(F.col("text")))), saved(known.distinct())
    return found.join(F.broadcast(known) if known.count() <= BROADCAST_DIGESTS else known, "digest").select("doc_id", "license_id", "part", "position")


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known license text and notice found in the documents, with the part of the text that is one."""
    return scan(table(spark, base_dir, "documents"), known_licenses(spark))
