"""License scans against searches with regular expressions."""

from __future__ import annotations

import re

import pytest

from tests.llm.documents import documents
from trackerlake.llm.licenses import PHRASES, TEMPLATES, compile_template, notices, scan_licenses, split_words

TEXTS = [
    "Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "All rights reserved.", "cc by cc-by CC/BY, cc bye",
    "apache licenses", "licensed under the terms of the gnu general public license as published by the free software foundation version 2",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    None, "", "mit\nlicense " * 5000, "émit license mit licenseé", "gnu general public", "word " * 50_000,
]


def test_phrases_and_labels(spark):
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                 if words[at] == phrase.split()[0] and words[at:at + len(phrase.split())] == phrase.split()]
        r, at = rows[i], [a for a, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in found}))
        assert {x for _, x in found} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    labels = [rows[i].labels for i in range(9)]
    assert labels == ["apache,apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc", "mit", "all-rights-reserved", "cc-by", "", "gpl,gpl-2.0", ""]
    assert scan_licenses(documents(spark, [None]).limit(0)).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the Example Project.
"""
NAMES = """* Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def labels_of(text):
    words = split_words(text)
    return {label for label, _, _ in notices(words, [compile_template(*t) for t in TEMPLATES])}


def test_whole_licenses():
    assert labels_of("Copyright 2020 Example\n" + MIT) == {"mit"}
    for middle in ("", NAMES, ADVERTISING + NAMES):
        assert labels_of(CONDITIONS + middle + DISCLAIMER) == {"bsd"}


@pytest.mark.parametrize("text, old, new", [
    (MIT, "THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED"),
    (MIT, """, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software""", ""),
    (MIT, "OTHER DEALINGS", "SOME DEALINGS"),
    (CONDITIONS + DISCLAIMER, "THIS SOFTWARE IS", "3. Redistributions must be free of charge. THIS SOFTWARE IS"),
    (CONDITIONS + NAMES + DISCLAIMER, "without specific", "with or without specific"),
    (CONDITIONS + ADVERTISING + NAMES + DISCLAIMER, "EVEN IF ADVISED", "UNLESS ADVISED"),
])
def test_changed_terms_are_refused(text, old, new):
    assert old in text and not labels_of(text.replace(old, new))


@pytest.mark.parametrize("text, end", [("a b c", 3), ("a x b c", 4), ("a x y b c", 5), ("a x y z b c", None), ("a b q r c", 5), ("a b q c", None), ("a b", None)])
def test_automaton(text, end):
    automaton = compile_template("t", "a <<var;most=2>> b <<beginOptional>>q r<<endOptional>> c")
    assert automaton.match(split_words(text), 0) == end


def test_unknown_marks_are_refused():
    for template in ("a <<what>> b", "a <<beginOptional>> b"):
        with pytest.raises(ValueError):
            compile_template("t", template)
