"""Quality classifier: boosted trees over statistics of each document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trackerlake.llm.boosting import Forest, fit
from trackerlake.llm.labelled import labelled_documents

#: Characters whose share of the text is a statistic of its own.
SIGNS = b"|!*&$%#<>{}=,.?"
#: Most labelled documents that a classifier is fitted on.
SAMPLE = 20_000

_UPPER, _LOWER, _DIGIT = (slice(ord(a), ord(b) + 1) for a, b in ("AZ", "az", "09"))


def statistics(text: str) -> list[float]:
    """Statistics of a whole text: lengths, shares of kinds of characters, and repetition. All are finite."""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.splitlines()
    n, n_words, n_lines = max(1, len(raw)), max(1, len(words)), max(1, len(lines))
    by_word, by_line = Counter(words), Counter(lines)
    next_same = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log1p(len(raw)), np.log1p(len(words)), np.log1p(len(lines)), (n - counts[32]) / n_words,
        counts[_UPPER].sum() / n, counts[_LOWER].sum() / n, counts[_DIGIT].sum() / n, counts[128:].sum() / n,
        *(counts[list(SIGNS)] / n),
        len(by_word) / n_words, max(by_word.values(), default=0) / n_words, next_same / n_words,
        len(by_line) / n_lines, max((len(k) * v for k, v in by_line.items() if v > 1), default=0) / n,
        sum(len(k) * (v - 1) for k, v in by_line.items()) / n,
    ]


def statistics_column(text: Column) -> Column:
    @pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [float(v) for v in statistics(t or "")])

    return measure(text)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str, usable: Column, sample: int = SAMPLE) -> Forest:
    """Fits the classifier on at most ``sample`` labelled documents; only their statistics reach the driver."""
    rows = (labelled_documents(docs, labels, label, usable, sample)
            .select("doc_id", "label", statistics_column(F.col("text")).alias("x")).toPandas().sort_values("doc_id"))
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(statistics("")))
    return fit(x, rows["label"].to_numpy(float))


def quality_score(text: Column, forest: Forest) -> Column:
    """Probability that a text is good. Null reads as empty; an empty text is scored by its statistics as any other."""
    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([statistics(t or "") for t in texts], float)
            yield pd.Series(forest.predict(x) if len(x) else np.empty(0))

    return score(text)
