"""Find known licence texts by digest.

A text is brought to a canonical form, so that case, punctuation, white space,
copyright statements and equivalent spellings make no difference. Wherever the
first words of a known licence occur, as many words as that licence has are
digested, and the digest is joined with those of the known ones. So a licence is
found as a whole document, as a line, and wrapped over lines inside a document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import count
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Spellings that mean the same, as pattern and replacement, after lower-casing.
SPELLINGS = {
    r"\blicence": "license",
    r"\bcopyright (?:owner|holder)": "copyright holder",
    r"\bsub license": "sublicense",
    r"\bnon commercial": "noncommercial",
    r"\b(?:version |v)(?<number>\d+)(?: 0)?\b": "version ${number}",
    r"\b(?:released|distributed|published|available) under\b": "licensed under",
    r"\b(?:this|the) (?:work|software|program|file|document|text) is licensed under\b": "licensed under",
    r"\bhttps\b": "http",
    r"\bneither the names? (?:[^ ]+ ){1,12}?nor the names of\b": "neither the name of the copyright holder nor the names of",
}
#: Words at the start of a known text that are searched for.
FIRST_WORDS = 4

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

BSD_CONDITIONS = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.""",
]


def _bsd(conditions: list[str]) -> list[str]:
    """The text with these conditions, numbered or not."""
    start = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    end = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    return ["\n".join([start, *listed, end]) for listed in (conditions, [f"{i}. {c}" for i, c in enumerate(conditions, 1)])]


def _gnu_headers() -> dict[str, list[str]]:
    """The statements that GNU licences ask for at the start of each file."""
    found = defaultdict(list)
    for short, name, versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))):
        for version in versions:
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            for kind in ("program", "library", "file", "software"):
                start = f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General Public License"
                found[f"{spdx}-or-later"].append(f"{start} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
                found[f"{spdx}-only"] += [f"{start} as published by the Free Software Foundation, version {version}.", f"{start} version {version} as published by the Free Software Foundation."]
    return found


NOTICES = {
    "MIT": ["MIT License\n" + MIT, MIT, "Licensed under the MIT License."],
    "ISC": ["ISC License\n" + ISC, ISC, "Licensed under the ISC License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License");', APACHE_HEADER],
    "GPL-2.0-only": ["Licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["Licensed under the GNU General Public License, version 3."],
    "LGPL-2.1-only": ["Licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0-only": ["Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0-only": ["Licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0.", MPL_HEADER],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Licensed under the 3-Clause BSD License.", *_bsd(BSD_CONDITIONS)],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Licensed under the 2-Clause BSD License.", *_bsd(BSD_CONDITIONS[:2])],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Licensed under the Creative Commons Zero 1.0 License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under the Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."],
}


def _shipped() -> dict[str, list[str]]:
    """Full texts from the files of this package; also without what stands before the preamble and after the terms."""
    found = {}
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms = re.search(r"(?:^\s*Preamble\s*$.*|\A.*)END OF TERMS AND CONDITIONS", text, re.DOTALL | re.MULTILINE)
        found[file.stem] = [text, terms[0]] if terms else [text]
    return found


def _joined(*parts: Mapping[str, list[str]]) -> dict[str, list[str]]:
    return {name: [text for part in parts for text in part.get(name, [])] for name in dict.fromkeys(name for part in parts for name in part)}


#: Licence texts, headers and one-line notices by SPDX identifier. Callers may add their own.
KNOWN = _joined(NOTICES, _gnu_headers(), _shipped())


def without_marks(text: Column) -> Column:
    """Lower-case text without copyright statements; punctuation and spaces shrink to one space, line ends stay.

    A statement ends with its line, or where a sentence about the licence begins.
    """
    opening = r"[.,;:)\]-]\s*(?:licen[cs]ed|released|distributed|published|available|permission|redistribution|(?:this|the) (?:work|software|program|library|file|document|text|source code))\b"
    statement = rf"(?:copyright\b|\(c\)|©)(?=.*\d{{4}}|[^\n]*\ball rights)(?:[^\n]*?(?={opening})|[^\n]*)"
    plain = F.regexp_replace(F.lower(text), rf"(?m)^[^\p{{L}}\p{{N}}\n(©]*(?:{statement}|all rights reserved\W*$)", "")
    return F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")


def _over_lines(pattern: str, replacement: str) -> tuple[str, str]:
    """A spelling whose words may stand on several lines; the line ends stay, after its first word."""
    number = count()
    pattern = pattern.replace("[^ ]", r"[^\s]")
    pattern = re.sub(" ", lambda _: f"(?<gap{next(number)}>[ \n]+)", pattern)
    first, space, others = replacement.partition(" ")
    return pattern, first + "".join(f"${{gap{i}}}" for i in range(next(number))) + space + others


def spelled(plain: Column) -> Column:
    """One spelling for each term in a text that ``without_marks`` has cleaned."""
    rules = [_over_lines(*rule) for rule in SPELLINGS.items()]
    changed = plain
    for pattern, replacement in rules:
        changed = F.regexp_replace(changed, pattern, replacement)
    # Most texts hold none of the terms; one search tells, instead of a replacement for each.
    any_term = "|".join(f"(?:{re.sub(r'[?]<[a-z]+[0-9]*>', '?:', pattern)})" for pattern, _ in rules)
    return F.when(plain.rlike(any_term), changed).otherwise(plain)


def _starts(firsts: set[str]) -> str:
    """Pattern of the places where one of these word sequences begins."""
    by_word = defaultdict(set)
    for first in firsts:
        word, _, others = first.partition(" ")
        by_word[word].add("".join(rf"[ \n]+{w}" for w in others.split()))
    return r"(?<=[ \n])(?=(?:" + "|".join(f"{word}(?:{'|'.join(sorted(others))})" for word, others in sorted(by_word.items())) + r")(?:[ \n]|$))"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: Mapping[str, list[str]] = KNOWN) -> DataFrame:
    """Every licence text found: ``<id_col>, line, license``.

    ``line`` is the one where the text starts, counted from 1; 0 stands for the
    whole document. A known text counts if it ends with a line: further words on
    its last line may change what it says. One that stands inside another is
    reported as well. Null and empty texts match nothing. A document that stands
    twice in the input is reported twice.
    """
    session = docs.sparkSession
    texts = session.createDataFrame([(name, text) for name, all_ in known.items() for text in all_], "license string, known string")
    cleaned = texts.select("license", without_marks(F.col("known")).alias("plain")).select("license", spelled(F.col("plain")).alias("plain"))
    forms = {(r["license"], " ".join(r["plain"].split())) for r in cleaned.where("plain is not null").collect()}
    forms = sorted((name, form, form.count(" ") + 1) for name, form in forms if form)
    if not forms:
        return docs.select(id_col, F.lit(0).alias("line"), F.lit("").alias("license")).limit(0)
    licences = session.createDataFrame(forms, "license string, form string, words int").select("license", F.sha2("form", 256).alias("digest"))
    sizes = sorted({(" ".join(form.split()[:FIRST_WORDS]), words) for _, form, words in forms})
    candidates = F.array(*[F.struct(F.lit(first).alias("first"), F.lit(words).alias("words")) for first, words in sizes])

    def rest(start: Column, most: Column | int) -> Column:
        """The text from a start on, with at least ``most`` words if it has them, and one character between words."""
        joined = F.array_join(F.slice("parts", start + 1, most), "")
        return F.regexp_replace(F.regexp_replace(joined, r" *\n[ \n]*", "\n"), " +", " ")

    def digest(start: Column, words: Column) -> Column:
        """Digest of so many words from a start on; null if more follow on the same line."""
        return _with(rest(start, words + 1), lambda text: _with(
            F.call_function("substring_index", F.translate(text, "\n", " "), F.lit(" "), words),
            lambda head: F.when(F.substring(text, F.length(head) + 1, F.lit(1)) == "\n", F.sha2(head, 256)),
        ))

    def tried(start: Column) -> Column:
        """Lengths and digests of the known texts that may stand at a start."""
        return _with(F.translate(rest(start, FIRST_WORDS), "\n", " "), lambda near: F.transform(
            F.filter(candidates, lambda c: near.startswith(c["first"])), lambda c: F.struct(c["words"].alias("words"), digest(start, c["words"]).alias("digest"))
        ))

    def breaks(part: Column) -> Column:
        return F.length(part) - F.length(F.translate(part, "\n", ""))

    # The row number also keeps filters from being moved below the costly steps, which would then run twice.
    plain = docs.select(F.col(id_col).alias("__id"), F.monotonically_increasing_id().alias("row"), without_marks(F.col(text_col)).alias("plain"))
    whole = plain.select("__id", "row", F.concat(F.lit("\n"), spelled(F.col("plain")), F.lit("\n")).alias("plain"))
    parts = whole.select("__id", "row", F.regexp_count("plain", F.lit(r"[^ \n]+")).alias("all_words"), F.split("plain", _starts({first for first, _ in sizes})).alias("parts"))
    # What leaves a text is small for each start: a text with many of them must not be copied to each.
    starts = F.transform(F.sequence(F.lit(1), F.size("parts") - 1), lambda i: F.struct(i.alias("start"), breaks(F.get("parts", i - 1)).alias("breaks"), tried(i).alias("tried")))
    each = parts.where(F.size("parts") > 1).select("__id", "row", "all_words", F.explode(starts).alias("s")).select("__id", "row", "all_words", "s.*")
    above = F.sum("breaks").over(Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, 0))
    lined = each.withColumn("line", above).select("__id", "row", "all_words", "start", "line", F.explode("tried").alias("t"))
    found = lined.select("__id", "row", "start", F.when(F.col("all_words") == F.col("t.words"), 0).otherwise(F.col("line")).alias("line"), F.col("t.digest").alias("digest"))
    placed = found.join(F.broadcast(licences), "digest")
    once = placed.groupBy("row", "start", "license").agg(F.first("__id").alias("__id"), F.min("line").cast("int").alias("line"))
    return once.select(F.col("__id").alias(id_col), "line", "license")
