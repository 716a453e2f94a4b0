"""Toxicity prediction with a chain of linear models.

The chain predicts one category after the other.  Each later model also sees
the probabilities of the earlier categories, so it can use that, say, spam and
insults go together.  In training it sees out-of-fold probabilities: those that
a model gives to documents it was not fitted on, as it will in use.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
#: Words are told apart by a hash of so many values.
SLOTS = 1 << 20
FOLDS = 3
#: Words tried by a model: those most unevenly spread over its two classes.
WORDS_PER_MODEL = 600
MIN_DOCUMENTS = 3
STEPS = 400


def word_slots(text: str | None) -> np.ndarray:
    """The slots of the distinct words of a text, whatever their case."""
    words = set(WORD.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % SLOTS for w in words), np.int32, len(words)))


@dataclass
class LinearModel:
    """Weights per word slot and per earlier category."""
    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def chance(self, slots: np.ndarray, earlier: list[float]) -> float:
        logit = self.bias + float(self.words[slots].sum()) + float(np.dot(self.earlier, earlier))
        return 1 / (1 + float(np.exp(-np.clip(logit, -30, 30))))

    @classmethod
    def fit(cls, texts: list[np.ndarray], earlier: np.ndarray, truth: np.ndarray, penalty: float) -> LinearModel:
        """Logistic regression with a penalty on absolute weights, which leaves a
        few telling words: thousands of rare ones would add up in a long text."""
        share = truth.mean() if len(truth) else 0.0
        constant = cls(np.zeros(SLOTS, np.float32), np.zeros(earlier.shape[1]), -30.0 if share < 0.5 else 30.0)
        if share in (0.0, 1.0):
            return constant
        slots = np.concatenate(texts)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        seen = np.bincount(slots, minlength=SLOTS)
        uneven = np.abs(np.bincount(slots[truth[owner] == 1], minlength=SLOTS) - seen * share) / np.sqrt(np.maximum(seen, 1))
        uneven[seen < MIN_DOCUMENTS] = 0
        chosen = np.argsort(-uneven, kind="stable")[:WORDS_PER_MODEL]
        chosen = chosen[uneven[chosen] > 0]
        column = np.full(SLOTS, -1, np.int16)
        column[chosen] = np.arange(len(chosen))
        used = np.flatnonzero(column[slots] >= 0)
        inputs = np.zeros((len(texts), len(chosen) + earlier.shape[1]), np.float32)
        inputs[owner[used], column[slots[used]]] = 1
        inputs[:, len(chosen):] = earlier
        del slots, owner, used
        mean = inputs.mean(axis=0, dtype=np.float64)
        spread = np.sqrt(np.maximum(np.einsum("ij,ij->j", inputs, inputs, dtype=np.float64) / len(texts) - mean ** 2, 1e-12))
        inputs -= mean.astype(np.float32)
        inputs /= spread.astype(np.float32)
        # Accelerated proximal gradient steps.
        turn = np.ones(inputs.shape[1], np.float32)
        for _ in range(20):
            turn = inputs.T @ (inputs @ (turn / max(float(np.linalg.norm(turn)), 1e-12)))
        step = 4 * len(texts) / max(1.05 * float(np.linalg.norm(turn)), 1e-6)
        weights = ahead = np.zeros(inputs.shape[1])
        bias, speed = float(np.log(share / (1 - share))), 1.0
        for _ in range(STEPS):
            off = 1 / (1 + np.exp(-np.clip(inputs @ ahead.astype(np.float32) + bias, -30, 30))) - truth
            moved = ahead - step * (inputs.T @ off.astype(np.float32)) / len(texts)
            moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
            bias -= 4 * float(off.mean())
            faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
            ahead, weights, speed = moved + (speed - 1) / faster * (moved - weights), moved, faster
        real = weights / spread
        constant.words[chosen] = real[:len(chosen)]
        return cls(constant.words, real[len(chosen):], bias - float(np.dot(real, mean)))


@dataclass
class ToxicityChain:
    categories: list[str]
    models: list[LinearModel] = field(default_factory=list)

    def chances(self, slots: np.ndarray) -> list[float]:
        found: list[float] = []
        for model in self.models:
            found.append(model.chance(slots, found))
        return found

    @classmethod
    def fit(cls, categories: list[str], texts: list[np.ndarray], truth: np.ndarray, penalty: float) -> ToxicityChain:
        """``truth`` has a column per category."""
        chain = cls(categories)
        earlier = np.zeros((len(texts), 0))
        folds = np.arange(len(texts)) % FOLDS
        for number in range(len(categories)):
            chain.models.append(LinearModel.fit(texts, earlier, truth[:, number], penalty))
            unseen = np.zeros(len(texts))
            for fold in range(FOLDS if number + 1 < len(categories) else 0):
                rest, now = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
                model = LinearModel.fit([texts[i] for i in rest], earlier[rest], truth[rest, number], penalty)
                unseen[now] = [model.chance(texts[i], list(earlier[i])) for i in now]
            earlier = np.column_stack([earlier, unseen])
        return chain


def learn_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_labelled: int = 20_000,
                penalty: float = 0.002) -> ToxicityChain:
    """Fit the chain in the order of ``categories``, columns of ``labels`` that
    are 1 where a document belongs to the category.

    At most ``max_labelled`` labelled documents, drawn by a hash of their id,
    are used; rows with a null label are not.  Without any labelled document
    every probability is almost 0.
    """
    drawn = (labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    slots = F.pandas_udf(lambda texts: texts.map(word_slots), "array<int>")
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", slots("text").alias("slots"), *categories).toArrow().sort_by("doc_id"))
    values = rows["slots"].combine_chunks()
    texts = np.split(values.flatten().to_numpy(), np.cumsum(values.value_lengths().to_numpy())[:-1]) if len(rows) else []
    truth = np.array([rows[c].to_numpy() for c in categories], float).T
    return ToxicityChain.fit(categories, texts, truth, penalty)


#: The labels' two judgements, from the more general to the one that is wanted.
CATEGORIES = ["low_quality", "toxic"]


def judge_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``p_low_quality``, ``p_toxic`` and ``is_toxic``.

    Takes ``labels (doc_id, quality, toxic)``.  Every row keeps its other
    columns; a null or empty text is judged as one without any word.
    """
    marked = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = docs.sparkSession.sparkContext.broadcast(learn_chain(docs, marked, CATEGORIES))
    names = [f"p_{category}" for category in CATEGORIES]

    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([chain.value.chances(word_slots(t)) for t in texts], columns=names)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*names, "is_toxic")]
    return docs.select(*kept, judge("text").alias("_judged")).select(
        *kept, *[f"_judged.{name}" for name in names], (F.col("_judged.p_toxic") >= threshold).alias("is_toxic"))
