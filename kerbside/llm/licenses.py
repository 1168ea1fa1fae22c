"""License scan: notices written as templates, matched word by word.

Templates use the usual license-list markup. ``<<beginOptional>> .. <<endOptional>>``
holds words that may be left out, and ``<<var;match="..";words="1-3">>`` stands for one
to three words that match a pattern. All other words are mandatory. The templates are
compiled into one automaton over words, which accepts a text from a given word on if its
mandatory wording is exactly that of a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import alnum_words, map_texts


class Template(NamedTuple):
    label: str
    text: str
    #: A bare name tells which license is meant; a notice grants it.
    name_only: bool = False
    #: Only the opening of a license text; what follows may differ from the license.
    partial: bool = False


_UNDER = '<<var;match="licen[sc]ed|released|distributed|available|provided">> under <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>> '
_VERSION = '<<var;match="version|v";words="0-1">> '

#: License names that count wherever they stand.
NAMES = [Template("mit", "mit license", True), Template("apache", "apache license", True), Template("gpl", "general public license", True)]

_HOLDERS = '<<var;match=".+";words="1-12">>'
_ITEM = '<<var;match="[1-4a-d]|i{1,3}";words="0-1">> '

_MIT_OPENING = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files <<beginOptional>>(the "Software")<<endOptional>>, to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
    of the Software"""
_MIT_PERSONS = ", and to permit persons to whom the Software is furnished to do so"
_MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this permission notice
    <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software. """
_MIT_WARRANTY = f""" THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND <<var;match="non|noninfringement">>
    <<beginOptional>>infringement<<endOptional>>. IN NO EVENT SHALL {_HOLDERS} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
    IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
    DEALINGS IN THE SOFTWARE"""

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met"""
_BSD_REST = f""": {_ITEM} Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. {_ITEM} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution.
    <<beginOptional>>{_ITEM} Neither the name of {_HOLDERS} nor the names of <<var;match="its|his|her|their|any";words="0-1">>
    <<beginOptional>>other<<endOptional>> contributors may be used to endorse or promote products derived from this software without
    specific prior written permission.<<endOptional>> THIS SOFTWARE IS PROVIDED BY {_HOLDERS} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
    NO EVENT SHALL {_HOLDERS} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
    NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
    IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"""

_ISC_OPENING = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""
_ISC_REST = f""". THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDERS} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDERS} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
    DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
    OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"""

_GPL_OPENING = "you can redistribute it and/or modify it under the terms of the GNU "
_GPL_PUBLISHED = " General Public License as published by the Free Software Foundation"
#: What stands before "General Public License" in the names of the GNU licenses.
_GPL_KINDS = {"gpl": "", "lgpl": '<<var;match="lesser|library">>', "agpl": "Affero"}
_GPL_REST = """<<beginOptional>>; either<<endOptional>> version <<var;match="[1-3]">> <<var;match="[01]";words="0-1">> of the License
    <<beginOptional>>, or (at your option) any later version<<endOptional>>. <<var;match=".+";words="1-8">> distributed in the hope that it will
    be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"""

#: Short notices, whole license texts, and the openings of these.
NOTICES = [
    Template("mit", _UNDER + "MIT License"),
    Template("mit", _MIT_OPENING + _MIT_PERSONS + _MIT_CONDITION + _MIT_WARRANTY),
    Template("mit-0", _MIT_OPENING + _MIT_PERSONS + "." + _MIT_WARRANTY),
    Template("json", _MIT_OPENING + _MIT_PERSONS + _MIT_CONDITION + "The Software shall be used for Good, not Evil." + _MIT_WARRANTY),
    Template("mit-partial", _MIT_OPENING, partial=True),
    Template("apache-2.0", _UNDER + "Apache License, " + _VERSION + "2.0"),
    Template("gpl-2.0", _UNDER + "<<beginOptional>>GNU<<endOptional>> General Public License, " + _VERSION + "2"),
    Template("gpl-3.0", _UNDER + "<<beginOptional>>GNU<<endOptional>> General Public License, " + _VERSION + "3"),
    *(Template(label, _GPL_OPENING + kind + _GPL_PUBLISHED + _GPL_REST) for label, kind in _GPL_KINDS.items()),
    *(Template(f"{label}-partial", _GPL_OPENING + kind + _GPL_PUBLISHED, partial=True) for label, kind in _GPL_KINDS.items()),
    *(Template(label, _UNDER + f"<<beginOptional>>GNU<<endOptional>> {kind} General Public License") for label, kind in _GPL_KINDS.items() if kind),
    Template("bsd", _BSD_OPENING + _BSD_REST),
    Template("bsd-partial", _BSD_OPENING, partial=True),
    Template("isc", _ISC_OPENING + _ISC_REST),
    Template("isc-partial", _ISC_OPENING, partial=True),
    Template("mpl-2.0", "subject to the terms of the Mozilla Public License, " + _VERSION + "2.0"),
    *(
        Template(f"cc-{short}", _UNDER + f'<<beginOptional>>a<<endOptional>> {name} <<var;match="[1-4]">> <<var;match="0|5">>')
        for short, long in {
            "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
            "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
            "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
        }.items()
        for name in (f"CC {short}", f"Creative Commons {long}")
    ),
]

_MARK = re.compile(r"<<(.*?)>>", re.S)


class TemplateAutomaton:
    """Automaton over words that runs all templates at once."""

    def __init__(self, templates: Iterable[Template]):
        self.templates = list(templates)
        self._empty: list[set[int]] = []
        self._word: list[dict[bytes, int]] = []
        self._pattern: list[list[tuple[re.Pattern, int]]] = []
        self.accept: dict[int, int] = {}
        self._starts = []
        for number, template in enumerate(self.templates):
            start = self._state()
            self.accept[self._compile(template.text, start)] = number
            self._starts.append(start)
        closures = [self._closure(s) for s in range(len(self._empty))]
        self.begin = frozenset().union(*(closures[s] for s in self._starts)) if self._starts else frozenset()
        if any(s in self.accept or self._pattern[s] and not self._word[s] and self._opens_wide(s) for s in self.begin):
            raise ValueError("a template must begin with a word or a pattern of plain words")
        self.words = [{w: closures[t] for w, t in d.items()} for d in self._word]
        self.patterns = [[(p, closures[t]) for p, t in d] for d in self._pattern]
        self.first = {w for s in self.begin for w in self._word[s]}
        self.first |= {w.encode() for s in self.begin for p, _ in self._pattern[s] for w in _plain_words(p.pattern.decode())}

    def _opens_wide(self, state: int) -> bool:
        return any(not _plain_words(p.pattern.decode()) for p, _ in self._pattern[state])

    def _state(self) -> int:
        self._empty.append(set())
        self._word.append({})
        self._pattern.append([])
        return len(self._empty) - 1

    def _compile(self, text: str, at: int) -> int:
        """Add the states of a template from state ``at`` on; returns the last one."""
        opened: list[int] = []
        for i, part in enumerate(_MARK.split(text)):
            if i % 2 == 0:
                for word in alnum_words(part.encode()):
                    to = self._state()
                    self._word[at][word] = to
                    at = to
            elif part == "beginOptional":
                opened.append(at)
                inner = self._state()
                self._empty[at].add(inner)
                at = inner
            elif part == "endOptional":
                after = self._state()
                self._empty[at].add(after)
                self._empty[opened.pop()].add(after)
                at = after
            elif part.startswith("var;"):
                options = dict(re.findall(r'(\w+)="(.*?)"', part))
                least, _, most = options.get("words", "1").partition("-")
                pattern, after = re.compile(options["match"].encode()), self._state()
                for n in range(int(most or least)):
                    if n >= int(least):
                        self._empty[at].add(after)
                    to = self._state()
                    self._pattern[at].append((pattern, to))
                    at = to
                self._empty[at].add(after)
                at = after
            else:
                raise ValueError(f"unknown markup: {part}")
        if opened:
            raise ValueError("an optional region is never closed")
        return at

    def _closure(self, state: int) -> frozenset[int]:
        seen, todo = set(), [state]
        while todo:
            s = todo.pop()
            if s not in seen:
                seen.add(s)
                todo += self._empty[s]
        return frozenset(seen)

    def match(self, words: list[bytes], start: int) -> dict[int, int]:
        """Templates accepted from word ``start`` on, with the end of the longest match."""
        states, found, at, n = self.begin, {}, start, len(words)
        while states and at < n:
            word, after = words[at], set()
            for s in states:
                if to := self.words[s].get(word):
                    after |= to
                for pattern, to in self.patterns[s]:
                    if pattern.fullmatch(word):
                        after |= to
            at += 1
            for s in after:
                if s in self.accept:
                    found[self.accept[s]] = at
            states = after
        return found

    def scan(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(start, end, template number) of every match, in order of start; an opening counts only where no whole text begins."""
        found = []
        for i, word in enumerate(words):
            if word in self.first and (matches := self.match(words, i)):
                whole = {t: end for t, end in matches.items() if not self.templates[t].partial}
                found += [(i, end, t) for t, end in sorted((whole or matches).items())]
        return found


def _plain_words(pattern: str) -> list[str]:
    """The words that a pattern such as ``general|licen[sc]ed`` stands for; none if it is open-ended."""
    words = [""]
    out: list[str] = []
    for choice in pattern.split("|"):
        words = [""]
        for piece in re.findall(r"\[\w+\]|\w|.", choice):
            letters = piece[1:-1] if len(piece) > 1 else piece
            if not letters.isalnum():
                return []
            words = [w + c for w in words for c in letters]
        out += words
    return out


_MATCHES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("name_only", pa.bool_()), ("partial", pa.bool_())]))


def scan_licenses(docs: DataFrame, templates: Iterable[Template] = (*NAMES, *NOTICES)) -> DataFrame:
    """Every place where a document's words match a template.

    Returns one row per document: doc_id, n_words, and matches, an array of (start, end,
    label, name_only, partial) with word positions from 0, end exclusive, in order of start. NULL and empty
    texts have no words and no matches; repeated rows each get a row; other columns are
    not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TemplateAutomaton(templates))

    def find(texts):
        automaton, n_words, matches = shared.value, [], []
        for text in texts:
            words = alnum_words(text)
            n_words.append(len(words))
            matches.append([
                {"start": a, "end": b, "label": automaton.templates[t].label, "name_only": automaton.templates[t].name_only,
                 "partial": automaton.templates[t].partial}
                for a, b, t in automaton.scan(words)])
        return [pa.array(n_words, pa.int64()), pa.array(matches, _MATCHES)]

    return map_texts(docs, find, "n_words bigint, matches array<struct<start:bigint,end:bigint,label:string,name_only:boolean,partial:boolean>>")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License names and notices of every document.

    The score is 1 if a whole notice or license text matches, 0.75 if only the opening of a license text does, 0.5 if only a license
    name stands there, else 0.
    """
    found = scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
    names = F.filter("matches", lambda m: m["name_only"])
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.withColumn("names", names).select(
        "doc_id", "n_words", F.size("names").cast("bigint").alias("n_base"),
        F.array_min("names.start").alias("first_word"), F.array_max("names.start").alias("last_word"),
        joined(F.col("names")).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.when(F.exists("matches", lambda m: ~m["name_only"] & ~m["partial"]), 1.0)
        .when(F.exists("matches", lambda m: m["partial"]), 0.75).when(F.size("names") > 0, 0.5).otherwise(0.0).alias("score"))
