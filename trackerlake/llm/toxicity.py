"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but what offends is a sentence. Every
sentence gets a probability from its words, and noisy-or joins them: a document
is toxic unless all its sentences are harmless. Training pushes the documents'
labels through that formula down to the words, so the model also says where the
offending sentences are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trackerlake.llm.labelled import labelled_documents

#: Most labelled documents that the model is fitted on.
SAMPLE = 12_000
HASH_BITS = 20
#: Word beginnings of these lengths are features beside the whole word, as one stem has many endings.
BEGINNINGS = (4, 5, 6)
#: Distinct words whose weights a task remembers at once.
REMEMBERED = 500_000

_ENDS = str.maketrans({c: "\n" for c in ".!?\r"})
_AROUND = ".,;:!?\"'()[]{}<>|*&$%#@=-_/\\"


def word_features(word: str) -> list[int]:
    """Hashed features of one word: itself and its beginnings."""
    word = word.strip(_AROUND).lower()
    if not word:
        return []
    parts = {word[:k] for k in BEGINNINGS if len(word) >= k} | {word + " "}
    return [zlib.crc32(p.encode("utf-8", "replace")) & (2 ** HASH_BITS - 1) for p in parts]


def sentences(text: str) -> list[str]:
    """The text cut at sentence ends and line ends; each cut stands for one character."""
    return text.translate(_ENDS).split("\n")


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class SentenceModel:
    weight: dict[int, float]
    bias: float
    _known: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def word_weight(self, word: str) -> float:
        w = self._known.get(word)
        if w is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            w = self._known[word] = sum(self.weight.get(f, 0.0) for f in word_features(word))
        return w

    def sentence_scores(self, text: str) -> np.ndarray:
        return _sigmoid(self.bias + np.array([sum(map(self.word_weight, s.split())) for s in sentences(text)]))

    def judge(self, text: str, least: float = 0.5) -> tuple[float, list[dict]]:
        """Noisy-or of the sentences' scores, and the sentences that score ``least`` or more, in characters."""
        scores = self.sentence_scores(text)
        found = []
        if scores.max() >= least:
            at = 0
            for sentence, p in zip(sentences(text), scores):
                if p >= least:
                    found.append({"start": at, "end": at + len(sentence), "score": float(p)})
                at += len(sentence) + 1
        return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum())), found


def fit_sentences(texts: list[str], labels: np.ndarray, keep: int = 5_000, steps: int = 300) -> SentenceModel:
    """Fits word weights from document labels.

    The ``keep`` features whose presence tells the labels apart best get a
    weight. Without both labels there are none, and every sentence has the same
    small score.
    """
    size = 2 ** HASH_BITS
    seen = np.zeros((2, size))
    cached: dict[str, list[int]] = {}
    for text, label in zip(texts, labels):
        here = set()
        for word in set(text.translate(_ENDS).split()):
            if word not in cached:
                cached[word] = word_features(word)
            here.update(cached[word])
        seen[int(label), list(here)] += 1
    n = np.array([max(1, (labels == 0).sum()), max(1, (labels == 1).sum())])[:, None]
    share = (seen + 0.5) / (n + 1)
    gap = (share[1] - share[0]) / np.sqrt((share * (1 - share) / n).sum(0))
    top = np.argsort(-np.abs(gap), kind="stable")[:keep]
    top = top[(np.abs(gap[top]) > 4) & (seen[:, top].sum(0) >= 5)]
    if len(top) == 0 or labels.min() == labels.max():
        return SentenceModel({}, -8.0)
    place = np.full(size, -1)
    place[top] = np.arange(len(top))

    # Sentences without any such feature all score the same and are only counted.
    doc, start, features = [], [], []
    plain = np.zeros(len(texts))
    for i, text in enumerate(texts):
        for sentence in sentences(text):
            own = [p for w in sentence.split() for f in cached[w] if (p := place[f]) >= 0]
            if own:
                doc.append(i)
                start.append(len(features))
                features.extend(own)
            else:
                plain[i] += 1
    doc, start, features = np.array(doc), np.array(start), np.array(features)
    owner = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(features))))
    w = np.zeros(len(top) + 1)  # the last one is the bias
    w[-1] = -5.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(owner, w[features], len(start))
        harmless = np.bincount(doc, np.logaddexp(0, z), len(texts)) + plain * np.logaddexp(0, w[-1])
        pull = np.where(labels == 1, -1 / np.expm1(np.clip(harmless, 1e-6, 500)), 1.0)
        dz = pull[doc] * _sigmoid(z)
        g = np.append(np.bincount(features, dz[owner], len(top)), dz.sum() + (pull * plain).sum() * _sigmoid(w[-1])) / len(texts)
        g[:-1] += 1e-5 * w[:-1]
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel({int(f): float(x) for f, x in zip(top, w)}, float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str, usable: Column, sample: int = SAMPLE) -> SentenceModel:
    """Fits the model on at most ``sample`` labelled documents, which reach the driver."""
    rows = labelled_documents(docs, labels, label, usable, sample).toPandas().sort_values("doc_id")
    return fit_sentences(rows["text"].tolist(), rows["label"].to_numpy(int))


def toxicity(text: Column, model: SentenceModel, least: float = 0.5) -> Column:
    """Struct of ``score`` and ``offending``, the spans (start, end, score) of sentences that score ``least`` or more.

    Null reads as empty; an empty text has one empty sentence and its small score.
    """
    @pandas_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.judge(t or "", least) for t in texts], columns=["score", "offending"])

    return judge(text)
