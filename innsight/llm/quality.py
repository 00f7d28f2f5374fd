"""Text quality learned from trusted examples and unlabelled text.

Only good documents need labels. The classifier minimises the non-negative
unbiased risk of positive-unlabelled learning: unlabelled text counts as bad,
corrected by the share of good text expected in it, and a correction that
falls below zero is undone, since a risk can't be negative. That share, the
class prior, is estimated from the same documents.

A document is described by how its words look, not by which they are: the
shapes of its words (case, digits, punctuation), of neighbouring pairs, and
how often a word follows itself. This holds for any language.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from innsight.llm.words import StretchCache, held, slices

SIZE = 1024  # hashed shapes and pairs of shapes
_LETTERS, _DIGITS, _REPEATS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+"), re.compile(r"(.)\1{3,}")


def shape(word: str) -> str:
    """What a word looks like: ``A`` for a run of capitals, ``a`` for other letters, ``0`` for digits, then its other signs.

    A sign that repeats counts up to three times.
    """
    word = _LETTERS.sub(lambda run: "A" if len(run[0]) > 1 and run[0].isupper() else "a", word)
    return _REPEATS.sub(r"\1\1\1", _DIGITS.sub("0", word))[:12]


class Describer:
    """Turns whole texts into rows of features."""

    def __init__(self):
        self.words = StretchCache(lambda new: list(map(self._code, new)), limit=400_000)

    @staticmethod
    def _code(word: str) -> int:
        """Hashes of the word and, in the last 20 bits, of its shape."""
        look = zlib.crc32(shape(word).encode("utf-8", "replace")) & 0xFFFFF
        return (zlib.crc32(word.encode("utf-8", "replace")) << 20) | look

    def rows(self, texts: list[str | None]) -> np.ndarray:
        """One row per text; a text without words gets zeros."""
        out = np.zeros((len(texts), SIZE + 1), np.float32)
        for row, found in zip(out, self.words.look_up(texts)):
            if found:
                words = np.array(found, np.int64)
                shapes = words & 0xFFFFF
                pairs = (shapes[:-1] * 31 + shapes[1:] * 17) % 1_000_003
                seen = np.bincount(shapes % (SIZE // 2), minlength=SIZE // 2)
                both = np.bincount(pairs % (SIZE // 2), minlength=SIZE // 2)
                row[:SIZE] = np.sqrt(np.concatenate([seen, both]) / len(words))
                row[SIZE] = np.sqrt(np.mean(words[1:] == words[:-1])) if len(words) > 1 else 0
        return out


@dataclass(frozen=True, eq=False)
class Model:
    weights: np.ndarray  # one per feature, then the intercept
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row is of good quality."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, rounds: int = 600, rate: float = 0.05,
        decay: float = 1e-4) -> Model:
    """Minimise the non-negative risk over rows known as good and rows of unknown quality."""
    good, mixed = (np.column_stack([x, np.ones(len(x))]) for x in (good, mixed))
    weights = np.zeros(good.shape[1])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for turn in range(1, rounds + 1):
        known, unknown = good @ weights, mixed @ weights
        bad_risk = np.logaddexp(0, unknown).mean() - prior * np.logaddexp(0, known).mean()
        bad_slope = sigmoid(unknown) @ mixed / len(mixed) - prior * (sigmoid(known) @ good) / len(good)
        good_slope = -prior * (sigmoid(-known) @ good) / len(good)
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + decay * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.999 ** turn)) + 1e-8)
    return Model(weights, prior)


def class_prior(good: np.ndarray, mixed: np.ndarray, least: float = 0.2) -> float:
    """The share of good rows among ``mixed``, from the scores of a model that tells both sets apart.

    Above any score, the mixed set holds at least the prior's share of what
    the good set holds there, so the smallest ratio found is the estimate.
    Only cuts with ``least`` of the good rows above them count, as the ratio
    of a few rows says little.
    """
    cuts = np.quantile(good, np.linspace(0, 1 - least, 50))
    above = [(np.mean(mixed >= c), np.mean(good >= c)) for c in cuts]
    return float(np.clip(min(m / g for m, g in above), 0.01, 0.99))


def train(good: np.ndarray, mixed: np.ndarray) -> Model:
    """Estimate the class prior, then fit the model. Without good rows, everything scores 0.5."""
    if not len(good) or not len(mixed):
        return Model(np.zeros(SIZE + 2), 0.5)
    # Half of each set finds the cut between them, the other half measures it.
    told = fit(good[::2], mixed[::2], 0.5)
    rest = (good[1::2], mixed[1::2]) if min(len(good), len(mixed)) > 1 else (good, mixed)
    return fit(good, mixed, class_prior(*map(told.score, rest)))


def held_out() -> Column:
    """A fixed fifth of the documents, by doc_id, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _described(rows: DataFrame) -> np.ndarray:
    """Features of the whole texts in ``rows``, worked out by the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describer = held(("describer",), Describer)
        for batch in batches:
            for texts in slices(batch["text"].to_pylist(), 64):
                yield pa.RecordBatch.from_pydict({"row": [r.tobytes() for r in describer.rows(texts)]})

    found = [bytes(r[0]) for r in rows.select("text").mapInArrow(run, "row binary").collect()]
    return np.frombuffer(b"".join(sorted(found)), np.float32).reshape(len(found), SIZE + 1)


def learn(docs: DataFrame, labels: DataFrame, most: int = 2000) -> Model:
    """Fit a model to labelled documents outside the held-out fifth.

    The trusted rows are those labelled 1. The unlabelled rows are drawn from
    all documents; their labels are not looked at. Each set holds about
    ``most`` documents, which bounds what the driver receives; whole texts
    are described, null ones as empty.
    """
    known = docs.where(~held_out()).select("doc_id", "text")
    good = known.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")

    def drawn(rows: DataFrame, seed: int) -> DataFrame:
        draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
        return rows.where(draw < most / max(rows.count(), 1)).limit(2 * most)

    return train(_described(drawn(good, 1)), _described(drawn(known, 2)))


def with_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of good quality; a column of this name is replaced.

    Only ``text`` is looked at. Null texts score as empty ones do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as many numbers as there are features
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describer = held(("describer",), Describer)
        for batch in batches:
            scores = [shared.value.score(describer.rows(texts)) for texts in slices(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())],
                                             names=[*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))


def score_documents(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted, 1 from ``threshold`` on.

    Repeated rows and rows without a doc_id are all kept; the latter are not
    held out. Other columns are ignored.
    """
    rows = with_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return rows.select("doc_id", "held_out", F.col("quality_score").alias("score"),
                       (F.col("quality_score") >= threshold).cast("int").alias("predicted"))
