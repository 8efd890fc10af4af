"""Sentence scores from a small recurrent network whose weights lie in a table.

The table has one row per known word (its vector), per hidden unit (weights of the word vector, then of the previous
state) and per output class. It describes one model, so its size does not depend on the texts; its weights are sent to the
executors with the scoring function. Sentences of a batch advance together, one word at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class RecurrentModel:
    words: dict[str, int]
    vectors: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def load(cls, table: DataFrame) -> RecurrentModel:
        """Read the weights from ``(layer, name, bias, weights)``; the last word vector stands for unknown words."""
        rows = table.select("layer", "name", "bias", "weights").collect()  # one model, whatever the number of texts
        words = [r for r in rows if r["layer"] == "word"]
        hidden, output = (sorted((r for r in rows if r["layer"] == layer), key=lambda r: int(r["name"]))
                          for layer in ("hidden", "output"))
        vectors = np.array([r["weights"] for r in words] + [[0.0] * len(words[0]["weights"])])
        return cls({r["name"]: i for i, r in enumerate(words)}, vectors, np.array([r["weights"] for r in hidden]),
                   np.array([r["bias"] for r in hidden]), np.array([r["weights"] for r in output]),
                   np.array([r["bias"] for r in output]))

    def classes(self, sentences: list[str]) -> np.ndarray:
        """Probability of each class for each sentence; a sentence without words keeps the state it starts with."""
        ids = [[self.words.get(w, len(self.words)) for w in WORD.findall(s.lower())] for s in sentences]
        length = np.array([len(i) for i in ids], np.int64)
        state = np.zeros((len(ids), len(self.hidden)))
        order = np.argsort(-length, kind="stable")
        for step in range(int(length.max(initial=0))):
            active = order[:np.count_nonzero(length > step)]
            seen = self.vectors[[ids[i][step] for i in active]]
            state[active] = np.tanh(np.hstack([seen, state[active]]) @ self.hidden.T + self.hidden_bias)
        score = state @ self.output.T + self.output_bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def model_scores(sentences: DataFrame, model: RecurrentModel) -> DataFrame:
    """``sentences`` (``post_id, position, sentence``) with the most likely class and its probability."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            chances = model.classes(frame["sentence"].tolist())
            yield frame.assign(score=chances.argmax(axis=1).astype(np.int32), probability=chances.max(axis=1))

    return (sentences.select("post_id", F.col("position").cast("int").alias("position"), "sentence")
            .mapInPandas(score, "post_id long, position int, sentence string, score int, probability double"))
