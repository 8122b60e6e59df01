"""Personal data: fixed patterns, and boosted trees over wider candidates.

Strict patterns give the base spans. Wider generators propose further,
overlapping spans, such as a phone number without a country code or an address
with "[at]". Trees judge them by their format and surroundings: the same digits
are a phone number after "call" and none after "part number". They learn from

- base spans of the corpus, as written and rewritten the way people hide them;
- candidates of the corpus that stand after a word for another kind of number;
- short phrases for every kind, so that no kind depends on what a corpus holds.

A threshold for each kind decides which candidates are redacted too. Those that
cannot be of their kind, such as a card number with a wrong check digit, never
are. All of it runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.llm.boosting import Forest, fit
from trackerlake.llm.columns import whole_text
from trackerlake.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

#: Patterns of the base spans. Possessive repeats and the checks on what stands
#: before keep the time linear in the text; neither changes what is found.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Patterns of candidates, which allow for more ways of writing.
WIDE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9.]?[0-9])",
    "card": r"(?<![0-9])[0-9]{4}([\x20._/-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}

#: Words before a span that speak for personal data, and words for other things written alike.
CUES = r"(?i)(?:mail|contact|write to|reach|phone|tel|call|mobile|cell|fax|text|card|visa|credit|paid|address|host|server|client|\bip)\b[^A-Za-z]*(?:(?:me|us|at|is|on|from|number|no|with|by)\b[^A-Za-z]*){0,2}$"
OTHERS = r"(?i)\b(?:version|ver|v|release|build|firmware|isbn|issn|doi|part|model|serial|sku|item|order|invoice|ticket|case|section|chapter|figure|table)\b[^A-Za-z]*(?:(?:is|number|no|code|id)\b[^A-Za-z]*){0,2}$"
#: How people write what the base patterns find: replacements for "@", for points, and for what separates digits.
HIDDEN = {"email": ((r"@", " [at] "), (r"\.", " [dot] ")), "ip": ((r"\.", "[.]"),), "card": ((r"[\x20-]", "."),), "phone": ((r"[\x20.()-]+", "-"),)}
#: Made-up examples for each kind, and the openings of phrases that make them personal data or something else.
SAMPLES = {
    "email": ("ann.lee@mail.example.org", "b7 [at] example [dot] net", "sales(at)example.com"),
    "ip": ("10.20.30.40", "192[.]0[.]2[.]17", "8.1.2.3"),
    "card": ("4539 1488 0343 6467", "4539.1488.0343.6467", "4539/1488/0343/6467", "4539148803436467"),
    "phone": ("555-010-2233", "(555) 010-2233", "555.010.2233", "555 010 2233"),
}
PERSONAL = ("", "see ", "and ", "my phone is ", "call ", "mail ", "contact: ", "card ", "paid by card number ", "host ", "address ", "(")
OTHERWISE = ("version ", "release ", "isbn ", "part number ", "model no. ", "serial: ", "order ", "invoice #", "section ")
#: Characters before a candidate that count as its surroundings.
NEAR = 32
#: Longer candidates are described like those of this length, which bounds the number of different descriptions.
LONGEST = 64
#: What all labelled candidates of a corpus weigh at most, however many they are; a made-up example weighs 1.
WEIGHT = 20_000

_SPAN = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets_fit(match: Column) -> Column:
    octets = F.transform(F.split(F.regexp_replace(match, r"[\[\]]", ""), r"\."), lambda o: F.ltrim(o, F.lit("0")))
    return F.forall(octets, lambda o: (F.length(o) < 3) | ((F.length(o) == 3) & (o <= F.lit("255"))))


def _accepted(kind: str, match: Column) -> Column:
    """Whether a match can be of its kind."""
    if kind == "ip":
        return _octets_fit(match)
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _located(text: Column, matches: Column, pattern: str) -> Column:
    """The matches with their places in characters and what stands around them.

    The text between the matches, from the same pattern, gives their distances.
    """
    between = F.split(text, pattern, -1)
    around = F.transform(matches, lambda m, i: F.struct(m.alias("match"), F.get(between, i).alias("gap"), F.get(between, i + 1).alias("next")))

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match"),
                        F.substring(x["gap"], -NEAR, NEAR).alias("before"), F.substring(x["next"], 1, 1).alias("after"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span).cast(_SPAN)).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return (F.when(F.size(matches) > 0, F.aggregate(around, begin, step, lambda done: done["spans"]))
             .otherwise(F.array().cast(_SPAN)))


def _features(kind: Column, c: Column) -> list[Column]:
    """Format and surroundings of a candidate, as numbers."""
    yes = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    size = lambda text: F.least(F.length(text), F.lit(LONGEST)).cast("double")
    count = lambda pattern: size(F.regexp_replace(c["match"], pattern, ""))
    return [
        *(yes(kind == k) for k in range(len(KINDS))),
        count("[^0-9]"), size(c["match"]), count("[A-Za-z0-9]"),
        yes(c["before"].rlike(CUES)), yes(c["before"].rlike(OTHERS)), yes(c["before"].rlike("[A-Za-z0-9]$")),
        yes(c["before"].rlike("[=\"'#$/_-]$")), yes(c["after"].rlike("[A-Za-z0-9_/=-]")),
    ]


#: How many numbers describe a candidate.
WIDTH = len(KINDS) + 8


def _span(s: Column, kind: int, *more: Column) -> Column:
    return F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), *more)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def located_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, base, candidates) of each row; both are arrays of spans in the order of their kinds."""
    rows = docs.select("doc_id", whole_text("text").alias("text"))
    for name, patterns in (("base", BASE), ("wide", WIDE)):
        rows = rows.withColumns({f"{name}_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in patterns.items()})
    rows = rows.select("doc_id", *(_located(F.col("text"), F.col(f"{name}_{k}"), p).alias(f"{name}_{k}")
                                   for name, patterns in (("base", BASE), ("wide", WIDE)) for k, p in patterns.items()))

    def base(rank: int, kind: str) -> Column:
        own = F.filter(f"base_{kind}", lambda s: _accepted(kind, s["match"]))
        return F.transform(own, lambda s: _span(s, rank))

    def candidates(rank: int, kind: str) -> Column:
        return F.transform(f"wide_{kind}", lambda c: _span(c, rank, _accepted(kind, c["match"]).alias("valid"),
                                                              c["match"].alias("match"), c["before"].alias("before"), c["after"].alias("after")))

    every = list(enumerate(KINDS))
    return rows.select("doc_id", F.array_sort(F.concat(*(base(*k) for k in every))).alias("base"),
                       F.concat(*(candidates(*k) for k in every)).alias("candidates"))


def _examples(spark: SparkSession) -> DataFrame:
    """The made-up phrases as candidates: (kind, match, before, after, y)."""
    rows = [(k, match, before, after, y) for k, kind in enumerate(KINDS) for match in SAMPLES[kind]
            for y, openings in ((1, PERSONAL), (0, OTHERWISE)) for before in openings for after in (" ", ".", "")]
    return spark.createDataFrame(rows, "kind int, match string, before string, after string, y int")


def _hidden(kind: Column, match: Column) -> Column:
    """A base span in a way of writing that hides it."""
    ways = [reduce(lambda m, r: F.regexp_replace(m, *r), HIDDEN[k], match) for k in KINDS]
    return F.get(F.array(*ways), kind)


def labelled_candidates(spans: DataFrame) -> DataFrame:
    """(kind, match, before, after, y) of the candidates whose surroundings or base span tell what they are.

    Valid candidates after a word for another thing are counter-examples. Others
    that overlap a base span of their kind are examples. The rest, which the
    trees are to judge, is left out.
    """
    known = lambda c: F.exists("base", lambda b: (b["kind"] == c["kind"]) & _overlap(b, c))
    other = F.col("before").rlike(OTHERS)
    return (spans.where(F.size("candidates") > 0)
                 .select(F.explode(F.transform("candidates", lambda c: F.struct(
                     *[c[name].alias(name) for name in ("kind", "match", "before", "after", "valid")], known(c).alias("known")))).alias("c"))
                 .select("c.*").where(F.col("valid") & (F.col("known") | other))
                 .select("kind", "match", "before", "after", F.when(other, 0).otherwise(1).alias("y")))


def fit_candidates(spans: DataFrame, sample: int = WEIGHT, precision: float = 0.95) -> tuple[Forest, list[float]]:
    """Trees from all labelled candidates of the corpus and the made-up phrases, and the least score for each kind.

    Every example counts as written and hidden. Candidates of one description
    are counted on Spark and fitted as one row with that weight, so the rows
    fitted grow with the ways of writing and not with the corpus. The examples
    and the counter-examples of each kind weigh as many rows as there are, but
    all together no more than ``sample``, in equal parts; so no kind outweighs
    the others. A kind's threshold is the lowest score from which on
    ``precision`` of its rows, by weight, are examples, but at least one half.
    """
    ways = F.when(F.col("y") == 1, F.array("match", _hidden(F.col("kind"), F.col("match")))).otherwise(F.array("match"))
    found = labelled_candidates(spans).withColumn("match", F.explode(ways)).withColumn("own", F.lit(1))
    every = found.unionByName(_examples(spans.sparkSession).withColumn("own", F.lit(0)))
    described = every.select("kind", "y", "own", F.array(*_features(F.col("kind"), F.struct("match", "before", "after"))).alias("x"))
    rows = sorted(described.groupBy("kind", "y", "own", "x").agg(F.count(F.lit(1)).alias("n")).collect())
    kinds, y, own, n = np.array([r[:3] + (r.n,) for r in rows]).T
    x, group = np.array([r.x for r in rows], float), 2 * kinds + y
    most = sample / (2 * len(KINDS)) * (1 + y)  # examples are there in two ways of writing
    weights = n * np.where(own == 1, np.minimum(1, most / np.maximum(np.bincount(group, own * n)[group], 1)), 1)
    forest = fit(x, y.astype(float), trees=30, depth=3, rate=0.3, weights=weights)
    scores = forest.predict(x)
    return forest, [_threshold(scores[kinds == k], y[kinds == k], weights[kinds == k], precision) for k in range(len(KINDS))]


def _threshold(scores: np.ndarray, y: np.ndarray, weights: np.ndarray, precision: float) -> float:
    steps, at = np.unique(-scores, return_inverse=True)  # from the highest score down
    right, every = np.bincount(at, weights * y).cumsum(), np.bincount(at, weights).cumsum()
    good = -steps[(-steps >= 0.5) & (right >= precision * every)]
    return float(good.min()) - 1e-9 if len(good) else 1.0


def find_personal_data(docs: DataFrame, sample: int = WEIGHT) -> DataFrame:
    """One row per document row: doc_id, base and spans.

    Both columns are arrays of (start, kind, end) sorted in this order, in
    characters with ``end`` exclusive; ``kind`` counts in ``KINDS``. ``spans``
    holds the base spans and every valid, selected candidate that overlaps none
    of them. Null and empty texts have no spans.
    """
    spans = stored(located_spans(docs), "spans")
    forest, least = fit_candidates(spans, sample)
    thresholds = F.array(*[F.lit(v) for v in least])

    open_ones = F.filter("candidates", lambda c: c["valid"] & ~F.exists("base", lambda b: _overlap(b, c)))
    described = F.transform(open_ones, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"),
                                                          F.array(*_features(c["kind"], c)).alias("x")))
    chosen = F.filter(described, lambda c: forest.column([c["x"][i] for i in range(WIDTH)]) >= F.get(thresholds, c["kind"]))
    more = F.transform(chosen, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return spans.select("doc_id", "base", F.when(F.size("candidates") > 0, F.array_sort(F.array_union("base", more)))
                                           .otherwise(F.col("base")).alias("spans"))


def spelled(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
