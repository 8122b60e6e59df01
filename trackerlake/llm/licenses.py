"""License scans with template markup compiled to token automata.

A template is license wording with three kinds of marks: the text between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing,
``<<var;most=N>>`` stands for up to N words of any kind, and ``<<alt;A|B>>`` for
one of the wordings A and B. A text has the license where all other words follow
each other exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words follow each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_MIT = """
permission is hereby granted free of charge to any person obtaining a copy of <<var;most=8>> and associated documentation files
<<beginOptional>>the software<<endOptional>> to deal in the software without restriction including without limitation the rights to
use copy modify merge publish distribute <<alt;sublicense|sub license>> and or sell copies of the software and to permit persons to whom
the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice <<beginOptional>>including the next paragraph<<endOptional>> shall be included in
all copies or substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and <<alt;noninfringement|non infringement>>
in no event shall <<var;most=20>> be liable for any claim damages or other liability whether in an action of contract tort or otherwise
arising from out of or in connection with the software or the use or other dealings in the software
"""

_BSD_OPENING = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
<<alt;|1|a|i>> redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
<<alt;|2|b|ii>> redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
in the documentation and or other materials provided with the distribution
"""
_BSD_ADVERTISING = """
<<alt;|3|c|iii>> all advertising materials mentioning features or use of this software must display the following
<<alt;acknowledgement|acknowledgment>> this product includes software developed by <<var;most=30>>
"""
_BSD_NAMES = """
<<alt;|3|4|c|d|iii|iv>> neither the name of <<var;most=20>> nor the names of <<alt;its|their>> contributors may be used to endorse or promote
products derived from this software without specific prior written permission
"""
_BSD_DISCLAIMER = """
this software is provided by <<var;most=20>> as is and any express or implied warranties including but not limited to the implied warranties
of merchantability and fitness for a particular purpose are disclaimed
in no event shall <<var;most=20>> be liable for any direct indirect incidental special exemplary or consequential damages including but not
limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any theory
of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software
even if advised of the possibility of such damage
"""

#: Wording of license notices and of whole licenses, with the label that a match gives.
TEMPLATES = (
    ("gpl-3.0", "licensed under the <<beginOptional>>terms of the<<endOptional>> gnu general public license "
                "<<beginOptional>>as published by the free software foundation<<endOptional>> version 3"),
    ("gpl-2.0", "licensed under the <<beginOptional>>terms of the<<endOptional>> gnu general public license "
                "<<beginOptional>>as published by the free software foundation<<endOptional>> version 2"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "<<beginOptional>>released<<endOptional>> under the mit license"),
    ("mit", _MIT),
    ("bsd", _BSD_OPENING + _BSD_DISCLAIMER),
    ("bsd", _BSD_OPENING + _BSD_NAMES + _BSD_DISCLAIMER),
    ("bsd", _BSD_OPENING + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER),
    ("cc-by-nc", "licensed under <<beginOptional>>a<<endOptional>> cc by nc <<var;most=2>> 0"),
    ("cc-by-sa", "licensed under <<beginOptional>>a<<endOptional>> cc by sa <<var;most=2>> 0"),
    ("all-rights-reserved", "all rights reserved"),
)

#: Every byte that is no part of a word becomes a space, and A-Z are lowered.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())

ROWS = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "notices array<struct<label:string,first_word:int,end_word:int>>, score double")


@dataclass(frozen=True)
class Automaton:
    """States 0 to ``accept``; ``on_word`` and ``on_any`` consume a word, ``skip`` consumes nothing."""

    label: str
    on_word: dict[int, dict[bytes, int]]
    on_any: dict[int, int]
    skip: dict[int, tuple[int, ...]]
    accept: int

    def _reach(self, states: set[int]) -> set[int]:
        todo, found = list(states), set(states)
        while todo:
            for nxt in self.skip.get(todo.pop(), ()):
                if nxt not in found:
                    found.add(nxt)
                    todo.append(nxt)
        return found

    def starts(self) -> set[bytes]:
        """Words that a match may begin with."""
        return {w for s in self._reach({0}) for w in self.on_word.get(s, ())}

    def match(self, words: list[bytes], at: int) -> int | None:
        """End of the shortest match that begins at word ``at``, if there is one."""
        states = self._reach({0})
        while self.accept not in states:
            if not states or at == len(words):
                return None
            word = words[at]
            states = self._reach({t for s in states for t in (self.on_word.get(s, {}).get(word), self.on_any.get(s)) if t is not None})
            at += 1
        return at


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of a template. Its first mandatory part must be wording."""
    on_word, on_any, skip = {}, {}, {}
    state, optional = 0, []
    for mark, text in re.findall(r"<<([^>]*)>>|([^<]+)", template):
        if mark == "beginOptional":
            optional.append(state)
        elif mark == "endOptional":
            begin = optional.pop()
            skip[begin] = (*skip.get(begin, ()), state)
        elif mark.startswith("var;most="):
            begin, most = state, int(mark.removeprefix("var;most="))
            for _ in range(most):
                on_any[state] = state + 1
                state += 1
            for s in range(begin, state):
                skip[s] = (*skip.get(s, ()), state)
        elif mark.startswith("alt;"):
            begin, ends = state, []
            for wording in mark.removeprefix("alt;").split("|"):
                state += 1
                skip[begin] = (*skip.get(begin, ()), state)
                for word in split_words(wording):
                    on_word.setdefault(state, {})[word] = state + 1
                    state += 1
                ends.append(state)
            state += 1
            for end in ends:
                skip[end] = (*skip.get(end, ()), state)
        elif mark:
            raise ValueError(f"unknown mark <<{mark}>>")
        for word in split_words(text):
            on_word.setdefault(state, {})[word] = state + 1
            state += 1
    if optional:
        raise ValueError("an optional part has no end")
    return Automaton(label, on_word, on_any, skip, state)


def split_words(text: str) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_PLAIN).split()


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words stand one after the other."""
    found, line = [], b" " + b" ".join(words) + b" "
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at = line.find(wanted)
        word = last = 0
        while at >= 0:
            word += line.count(b" ", last, at)
            found.append((word, label))
            last, at = at, line.find(wanted, at + 1)
    return found


def notices(words: list[bytes], automata: list[Automaton]) -> list[tuple[str, int, int]]:
    """(label, first word, end) of each place that an automaton accepts."""
    found, have = [], set(words)
    for a in automata:
        for first in a.starts() & have:
            at = -1
            for _ in range(words.count(first)):
                at = words.index(first, at + 1)
                end = a.match(words, at)
                if end is not None:
                    found.append((a.label, at, end))
    return sorted(found, key=lambda x: (x[1], x[0], x[2]))


def scan_licenses(docs: DataFrame, templates=TEMPLATES, phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document row with the licenses that its whole text names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases; ``notices`` are the places where a template matches, and ``labels``
    joins both. ``score`` is 1 with a notice, 0.5 with a phrase only, else 0.
    Null and empty texts have no words and no license. ``first_word`` and
    ``last_word`` are null where no phrase was found.
    """
    wanted = PHRASES if phrases is None else phrases
    automata = [compile_template(label, template) for label, template in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = split_words(text.as_py() or "")
                base, full = phrase_places(words, wanted), notices(words, automata)
                at, named = [p for p, _ in base], {label for _, label in base}
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "n_base": len(base),
                    "first_word": min(at, default=None), "last_word": max(at, default=None),
                    "base_labels": ",".join(sorted(named)), "labels": ",".join(sorted(named | {n[0] for n in full})),
                    "notices": [{"label": a, "first_word": b, "end_word": c} for a, b, c in full],
                    "score": 1.0 if full else 0.5 if base else 0.0,
                })
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, ROWS)


_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32())]))),
    ("score", pa.float64()),
])
