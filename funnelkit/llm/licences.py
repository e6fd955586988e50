"""Texts that are a known licence, whatever its typography, copyright lines or spelling.

A text and the known licences take the same canonical form, and the digests of the
whole forms are joined.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPELLINGS = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled",
    "centre": "center", "favour": "favor", "fulfil": "fulfill", "judgement": "judgment", "labelled": "labeled", "licence": "license",
    "licences": "licenses", "licenced": "licensed", "merchantibility": "merchantability", "organisation": "organization",
    "owner": "holder", "owners": "holders", "programme": "program", "recognise": "recognize", "sublicence": "sublicense", "whilst": "while", "wilful": "willful",
}
"""Spellings that mean the same in a licence, and the one that stands for both."""

MIT = """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_2 = """BSD 2-Clause License

Copyright (c) <year>, <copyright holders>

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_3 = BSD_2.replace("BSD 2-Clause", "BSD 3-Clause").replace(
    "\n\nTHIS SOFTWARE",
    "\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n\nTHIS SOFTWARE",
)

NOTICE = (
    r"(?im)^[^\S\n]*(?:copyright\b[\s:,]*(?:\(c\)|©|&copy;|[<\[{]|\d{4}\b)|\(c\)\s*(?:copyright\b|[<\[{]|\d{4}\b)|©"
    r"|(?-i:Copyright[^\S\n]+(?!Holder|Owner|Notice|Licen[cs]e|Law|Act\b)\p{Lu}))[^\n]*"
)
"""A line that says who holds the copyright, not licence text that a line break left beginning with the word."""
RESERVED = r"(?i)\ball\s+rights\s+reserved\b\.?"
ADDRESS = r"(?i)<?\bhttps?://[^\s>]*>?"
LIST_MARK = r"(?m)(?:^|(?<=\s))(?:\d{1,2}[.)]|[*•-])(?=\s)"
"""Anywhere, since a line break may come before any number."""

LONG = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
KNOWN = {"MIT": MIT, "ISC": ISC, "BSD-2-Clause": BSD_2, "BSD-3-Clause": BSD_3} | {name: files("funnelkit.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8") for name in LONG}
END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """A text without what licences vary in: copyright lines, web addresses, list marks, case, punctuation, white space, spelling."""
    lines = text
    for varying in (RESERVED, ADDRESS, NOTICE, LIST_MARK):
        lines = F.regexp_replace(lines, varying, " ")
    words = F.filter(F.split(F.lower(lines), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    same = F.create_map(*(F.lit(x) for pair in SPELLINGS.items() for x in pair))
    return F.array_join(F.transform(words, lambda w: F.coalesce(F.try_element_at(same, w), w)), " ")


def digest_of(text: Column) -> Column:
    return F.sha2(canonical(F.coalesce(text, F.lit(""))), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """The texts of ``KNOWN``, those with advice on their use after the terms also without it."""
    short = [(name, text[: text.index(END)] + end) for name, text in KNOWN.items() if END in text for end in ("", END)]
    return spark.createDataFrame([*KNOWN.items(), *short], "licence string, text string")


def match_licences(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the texts that are a known licence as a whole.

    One row per row of ``docs``: the id, ``licence`` (null if none; the first by name
    where known texts are alike) and ``canonical_sha256``.  Texts without words, null
    ones too, match nothing.
    """
    known = licences.select("licence", digest_of(F.col("text")).alias("canonical_sha256")).groupBy("canonical_sha256").agg(F.min("licence").alias("licence"))
    known = known.where(F.col("canonical_sha256") != F.sha2(F.lit(""), 256))
    found = docs.select(F.col(id_col), digest_of(F.col(text_col)).alias("canonical_sha256"))
    return found.join(known, "canonical_sha256", "left").select(id_col, "licence", "canonical_sha256")
