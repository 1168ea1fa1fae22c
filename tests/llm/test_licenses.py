"""Template markup, and license names against a plain search."""

from __future__ import annotations

import re

import pytest

from kerbside.llm.licenses import Template, TemplateAutomaton, document_licenses, scan_licenses
from kerbside.llm.text import alnum_words

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def accepted(template: str, text: str) -> bool:
    words = alnum_words(text.encode())
    return TemplateAutomaton([Template("x", template)]).match(words, 0).get(0) == len(words)


def test_optional_and_replaceable_regions():
    template = 'Use of <<beginOptional>>this <<beginOptional>>fine<<endOptional>> work<<endOptional>> by <<var;match=".+";words="0-2">> is free'
    for text in ("Use of by is free", "USE OF this work by anyone is free!", "use of this fine work by Ann Lee is free"):
        assert accepted(template, text), text
    for text in ("use of fine work by x is free", "use of this work by one two three is free", "use of this work by x is", "use by x is free"):
        assert not accepted(template, text), text


def test_faulty_markup_is_refused():
    for text in ("a <<beginOptional>> b", "a <<what>> b", '<<var;match=".+">> a'):
        with pytest.raises(ValueError):
            TemplateAutomaton([Template("x", text)])


def test_notices_and_odd_texts(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.", None, "", "the mit  licence", "mit license " * 40_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as matches")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    labels = [{m["label"] for m in got[i]["matches"]} for i in range(8)]
    assert labels == [{"apache", "apache-2.0"}, {"cc-by-nc"}, {"mit"}, {"gpl", "gpl-3.0"}, set(), set(), set(), {"mit"}]
    assert len(got[7]["matches"]) == 40_000
    assert scan_licenses(docs.limit(0)).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_license_texts_count_only_as_a_whole(spark, tmp_path):
    """The whole text, and the text with a condition left out, added (one of them made up) or cut off."""
    before, condition, warranty = MIT.split("\n\n")
    free = before.replace(",\nsubject", ", subject").replace(", subject to the following conditions:", ".")
    texts = [MIT, f"{free} {warranty}", f"{before} {condition} The Software shall be used for Good, not Evil. {warranty}",
             f"{before} {condition} The Software shall not be used on Mondays. {warranty}", before]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.labels, r.score) for r in document_licenses(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(5)] == [("mit", 1.0), ("mit-0", 1.0), ("json", 1.0), ("mit-partial", 0.75), ("mit-partial", 0.75)]


def test_standard_notices_of_related_licenses(spark):
    gnu = """This library is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published
        by the Free Software Foundation, either version {} of the License, or (at your option) any later version. This library is distributed
        in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
        PARTICULAR PURPOSE."""
    notices = {
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not distributed": {"mpl-2.0"},
        "subject to the terms of the Mozilla Public License, version 2.0": {"mpl-2.0"},
        "Licensed under the Apache License, v. 2.0": {"apache", "apache-2.0"},
        "Released under the GNU Lesser General Public License": {"gpl", "lgpl"},
        gnu.format("General", "3"): {"gpl"},
        gnu.format("Lesser General", "2.1"): {"gpl", "lgpl"},
        gnu.format("Library General", "2"): {"gpl", "lgpl"},
        gnu.format("Affero General", "3"): {"agpl", "gpl"},
        gnu.format("Affero General", "3").split(", either")[0]: {"agpl-partial", "gpl"},
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r.doc_id: {m["label"] for m in r.matches} for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(notices))] == list(notices.values())


def test_names_in_the_corpus(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    texts = dict(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect())
    rows = document_licenses(spark, source).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if " ".join(words[i : i + len(phrase.split())]) == phrase]
        base = sorted({label for _, label in places})
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(base))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(base) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
