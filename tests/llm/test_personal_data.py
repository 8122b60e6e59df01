"""Personal data against the plain patterns in Python. All names and numbers are made up for the tests."""

from __future__ import annotations

import re

from tests.llm.documents import documents
from trackerlake.llm import personal_data
from trackerlake.llm.boosting import fit
from trackerlake.llm.personal_data import KINDS, find_personal_data, fit_candidates, located_spans

TEXTS = [
    "Mail bob.x@mail.example.com or a@b.c_d@e.f, not a@b.", "é 10.0.0.255 and 1.2.3.256, 1.2.3.4.5.6.7.8 01.002.0003.4",
    "card 4539 1488 0343 6467, 4539148803436468, 45391488034364670000000 1  2-3", "call +1 (555) 010-9999. or +1-2 or +49 30 1234567 8 9 10 11",
    None, "", "9" * 60_000, "a.b" * 30_000, "x@y.z " * 300, "+" * 500, "ü" * 40_000 + " ip 1.1.1.1", "12 34 5678 9012 3456 7",
    "a@b.com 4539148803436467 +14155550101 9.9.9.9", "(555) 010-2222 and 555.010.3333", "1 " * 10, "4 5 3 9 1 4 8 8 0 3 4 3 6 4 6 7",
]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def counts(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in match.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def test_base_spans(spark):
    found = {r.doc_id: r for r in find_personal_data(documents(spark, TEXTS)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        slow = text and len(text) > 20_000 and kinds_absent(text)
        wanted = [] if slow else sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS)
                                        for m in re.finditer(PATTERNS[kind], text or "") if counts(kind, m[0]))
        assert [tuple(s) for s in found[i].base] == wanted, i
        assert set(wanted) <= {tuple(s) for s in found[i].spans}


def kinds_absent(text):
    """Long runs without any match, for which the plain patterns take quadratic time."""
    return len(set(text)) <= 3


def test_similar_formats_are_added(spark):
    texts = [f"text {i} phone +1 (555) 010-{1000 + i} end" for i in range(200)] + [f"number 555.010.12{i:02d}3x {i}" for i in range(50)] + ["phone (555) 010-7777 end"]
    last = find_personal_data(documents(spark, texts)).where(f"doc_id = {len(texts) - 1}").first()
    assert not last.base and [tuple(s) for s in last.spans] == [(6, 3, 20)]


def card(i, between):
    first = f"4539{i:011d}"
    digits = first + next(d for d in "0123456789" if luhn(first + d))
    return between.join(digits[k:k + 4] for k in range(0, 16, 4))


def plain_and_hidden(n):
    """Texts with what base patterns find, what they miss, and what is no personal data."""
    plain = [f"{t} end" for i in range(n) for t in (f"mail user{i}@mail.example.com", f"host 10.0.{i % 200}.7", f"card {card(i, ' ')}")]
    hidden = [t for i in range(n) for t in (f"user{i} [at] mail [dot] com", f"10[.]0[.]{i % 200}[.]1", card(i, "."), card(i, "/"))]
    wrong = [t for i in range(n) for t in (f"10[.]0[.]{300 + i}[.]1", card(i, ".")[:-1] + str((int(card(i, ".")[-1]) + 1) % 10))]
    return plain, hidden, wrong


def test_many_hidden_addresses_are_all_added(spark):
    plain, hidden, wrong = plain_and_hidden(150)
    rows = find_personal_data(documents(spark, [f"see {t} end" for t in hidden + wrong] + plain)).where(f"doc_id < {len(hidden + wrong)}").collect()
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in rows}
    assert [i for i, t in enumerate(hidden) if (4, 4 + len(t)) not in found[i]] == []
    assert not any(found[len(hidden) + i] for i in range(len(wrong)))


def test_a_frequent_kind_leaves_the_others_theirs(spark):
    plain, hidden, _ = plain_and_hidden(3)
    texts = [f"see {t} end" for t in hidden] + plain + [f"host 10.1.{i % 250}.{i // 250} get" for i in range(3000)]
    rows = find_personal_data(documents(spark, texts), sample=80).where(f"doc_id < {len(hidden)}").collect()
    assert all((4, 4 + len(hidden[r.doc_id])) in [(s.start, s.end) for s in r.spans] for r in rows)


def test_every_candidate_of_the_corpus_counts(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(personal_data, "fit", lambda x, *_, **more: fitted.append(x) or fit(x, *_, **more))
    fit_candidates(located_spans(documents(spark, [f"mail {'u' * n}@mail.example.com" for n in range(1, 40)])), sample=8)
    assert {n + len("@mail.example.com") for n in range(1, 40)} <= set(fitted[0][:, len(KINDS) + 1])


def test_one_document_does_not_depend_on_the_others(spark):
    texts = ["see user[at]home.b", "a" * 90 + " [at] mail [dot] com", "call 555-010-4321", "host 10[.]1[.]2[.]3"]
    alone = [find_personal_data(documents(spark, [t])).first().spans for t in texts[:2]]
    together = [r.spans for r in find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [[tuple(s) for s in spans] for spans in alone] == [[(4, 0, 18)], [(0, 0, 110)]]
    assert together[:2] == alone and all(together)


def test_surroundings_decide(spark):
    """Held-out phrases: precision and recall of each kind, with the same values in both surroundings."""
    plain, _, _ = plain_and_hidden(60)
    values = {"email": [f"u{i} [at] site{i} [dot] org" for i in range(8)], "ip": [f"172[.]16[.]{i}[.]{i + 9}" for i in range(8)],
              "card": [card(900 + i, ".") for i in range(8)], "phone": [f"{200 + i}-456-78{i}0" for i in range(8)]}
    personal = {"email": "you can reach us at ", "ip": "requests from client ", "card": "charged to visa ", "phone": "my mobile number is "}
    cases = [(kind, opening + v, len(opening), wanted) for kind in KINDS for v in values[kind]
             for opening, wanted in ((personal[kind], True), ("the firmware build ", False), ("has item code ", False))]
    found = {r.doc_id: r.spans for r in find_personal_data(documents(spark, [c[1] for c in cases] + plain)).where(f"doc_id < {len(cases)}").collect()}
    for kind in KINDS:
        hits = [(wanted, any(s.start == at for s in found[i])) for i, (k, _, at, wanted) in enumerate(cases) if k == kind]
        right, selected = sum(w and h for w, h in hits), sum(h for _, h in hits)
        assert right >= 0.9 * 8 and right >= 0.9 * selected, (kind, right, selected)


def test_no_rows(spark):
    assert find_personal_data(documents(spark, [None]).limit(0)).count() == 0
