"""Preference formatting against a plain Python version. All turns are made up for the tests."""

from __future__ import annotations

from trackerlake.llm.preferences import format_preferences

A, B, C, D = ("user", "Hi"), ("assistant", "Hello ünï"), ("user", "More?"), ("assistant", "Yes")
PAIRS = [
    (1, [A, B, C, D], [A, B, C, ("assistant", "No")]), (2, [A, B], [A, B]), (3, [A, B], [C, D]), (4, [A], [A, B, C, D]),
    (5, None, [A]), (6, [A, (None, "x")], [A, ("assistant", None)]), (7, [], []), (8, [None, A], [A]), (9, [A, B] * 300, [A, B] * 299 + [A, D]),
]
SCHEMA = "pair_id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"


def render(turns):
    return "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in turns)


def test_prompt_and_completions(spark):
    rows = {r.pair_id: r for r in format_preferences(spark.createDataFrame([(*p, "x") for p in PAIRS], SCHEMA)).collect()}
    assert len(rows) == len(PAIRS)
    for pair, chosen, rejected in PAIRS:
        chosen, rejected = ([t for t in side or [] if t] for side in (chosen, rejected))
        n = 0
        while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
            n += 1
        row = rows[pair]
        assert row.prompt == render(chosen[:n]) and row.prompt_turns == n
        for side, turns in (("chosen", chosen[n:]), ("rejected", rejected[n:])):
            assert row[side] == render(turns)
            learnt = [row[side][s.start:s.end] for s in row[f"{side}_learnt"]]
            assert learnt == [f"{t or ''}<|im_end|>\n" for r, t in turns if r == "assistant"]


def test_no_rows(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
