"""Language identification with a linear-chain conditional random field.

Every word gets a score per language from hashed features: its prefixes and
suffixes, its character n-grams, and whether it is among a language's frequent
words. Learned transitions say how likely the language is to change from word
to word. Forward-backward turns both into the probability of each language at
each word, so text that switches languages is labelled where it switches; a
document's language is the one with the most expected words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from innsight.llm.words import StretchCache, held, slices, stretches

UNKNOWN = "und"


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    return "".join(filter(str.isalpha, word)).lower()


@dataclass(frozen=True, eq=False)
class Model:
    languages: list[str]
    weights: np.ndarray  # one row per hashed feature
    transitions: np.ndarray
    lexicon: dict[str, int]  # frequent words, with a bit for each language

    def features(self, word: str) -> list[int]:
        """Rows of ``weights`` for a word of letters."""
        framed = f"<{word}>"
        grams = {framed[i:i + n] for n in (2, 3, 4) for i in range(len(framed) - n + 1)}
        names = [*grams, "^" + word[:2], "^" + word[:3], "$" + word[-2:], "$" + word[-3:]]
        bits = self.lexicon.get(word, 0)
        names += [f"#{i}" for i in range(len(self.languages)) if bits >> i & 1]
        return [zlib.crc32(name.encode()) % len(self.weights) for name in names]


def _forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray,
                      sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label at each word, and of each label pair over all neighbours.

    ``scores`` holds exponentiated word scores of all sequences one after the
    other. All sequences advance together, the longest first, so that those
    still running are always the first ones.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")
    forward, pairs = np.empty_like(scores), np.zeros_like(transitions)
    state = np.ones((len(sizes), scores.shape[1]), scores.dtype)
    for step, n in enumerate(running):
        at = starts[:n] + step
        state = (state[:n] @ transitions if step else state[:n]) * scores[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    out = np.empty_like(scores)
    back = np.ones((len(sizes), scores.shape[1]), scores.dtype)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = starts[:n] + step
        found = forward[at] * back[:n]
        out[at] = found / found.sum(axis=1, keepdims=True)
        if step:
            ahead = scores[at] * back[:n]
            before = forward[at - 1]
            back[:n] = ahead @ transitions.T
            total = (before * back[:n]).sum(axis=1, keepdims=True)
            pairs += (before / total).T @ ahead * transitions
            back[:n] /= back[:n].sum(axis=1, keepdims=True)
    return out, pairs


def train(rows: list[tuple[str, str]], size: int = 1 << 17, span: int = 24, rounds: int = 25,
          rate: float = 0.1, frequent: int = 200, seed: int = 5) -> Model:
    """Fit a model to (text, language) rows.

    Spans of up to ``span`` words from different texts are strung together, so
    the model also learns how switches look.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in rows})
    spans, counts = [], [Counter() for _ in languages]
    for text, language in rows:
        words = [w for w in map(letters, stretches(text)) if w]
        counts[languages.index(language)].update(words)
        spans += [(languages.index(language), words[i:i + span]) for i in range(0, len(words), span)]
    lexicon: dict[str, int] = {}
    for i, own in enumerate(counts):
        for word, _ in own.most_common(frequent):
            lexicon[word] = lexicon.get(word, 0) | 1 << i
    model = Model(languages, np.zeros((size, len(languages))), np.zeros((len(languages),) * 2), lexicon)
    if not spans:
        return model

    spans = [spans[i] for i in rng.permutation(len(spans))]
    labels = np.repeat([label for label, _ in spans], [len(words) for _, words in spans])
    words = [w for _, own in spans for w in own]
    cells = [model.features(w) for w in words]
    flat, lengths = np.concatenate(cells), np.array([len(c) for c in cells])
    offsets, word_of = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(words)), lengths)
    starts = np.arange(0, len(words), 8 * span)
    sizes = np.diff(np.append(starts, len(words)))
    truth = np.eye(len(languages))[labels]
    inner = np.ones(len(words), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    true_pairs = truth[at - 1].T @ truth[at]
    moment = [np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)]
    for _ in range(rounds):  # adaptive gradient steps on the log-likelihood
        scores = np.add.reduceat(model.weights[flat], offsets)
        found, pairs = _forward_backward(np.exp(scores - scores.max(axis=1, keepdims=True)),
                                         np.exp(model.transitions), starts, sizes)
        miss = (truth - found)[word_of]
        slope = np.stack([np.bincount(flat, miss[:, i], size) for i in range(len(languages))], axis=1)
        steps = (slope - 0.01 * model.weights, true_pairs - pairs - 0.01 * model.transitions)
        for values, step, past in zip((model.weights, model.transitions), steps, moment):
            past += step ** 2
            values += rate * step / np.sqrt(past)
    return model


class Labeller:
    """Applies a model to whole texts."""

    def __init__(self, model: Model):
        self.model, self.table, self.used = model, np.empty((1024, len(model.languages)), np.float32), 0
        self.transitions = np.exp(model.transitions).astype(np.float32)
        self.rows = StretchCache(self._look_up, limit=600_000)
        self.row_of = {"": -1}  # of words reduced to their letters

    def _look_up(self, words: list[str]) -> list[int]:
        """A row of exponentiated scores for each word, -1 for words without letters."""
        if not self.rows:
            self.row_of, self.used = {"": -1}, 0
        plain = [letters(w) for w in words]
        for part in slices(list({w for w in plain if w not in self.row_of}), 20_000):
            self._score(part)
        return [self.row_of[w] for w in plain]

    def _score(self, words: list[str]) -> None:
        """Add new words to the table."""
        cells = [self.model.features(w) for w in words]
        lengths = np.array([len(c) for c in cells])
        flat = np.fromiter(chain.from_iterable(cells), np.int64, lengths.sum())
        scores = np.add.reduceat(self.model.weights[flat], np.cumsum(lengths) - lengths)
        end = self.used + len(words)
        while end > len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[self.used:end] = np.exp(scores - scores.max(axis=1, keepdims=True)).clip(1e-12)
        self.row_of.update(zip(words, range(self.used, end)))
        self.used = end

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of all words with letters, and their number per text."""
        rows = [np.array(r, np.int64) for r in self.rows.look_up(texts)]
        rows = [r[r >= 0] for r in rows]
        sizes = np.array([len(r) for r in rows], np.int64)
        scores = self.table[np.concatenate(rows)] if len(rows) else self.table[:0]
        return _forward_backward(scores, self.transitions, np.cumsum(sizes) - sizes, sizes)[0], sizes

    def documents(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; the score is the expected share of its words."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.model.languages:
            return names, scores
        found, sizes = self.words(texts)
        known = np.flatnonzero(sizes)
        if len(known):
            sums = np.add.reduceat(found.astype(float), (np.cumsum(sizes) - sizes)[known]) / sizes[known, None]
            for i, best, share in zip(known, sums.argmax(axis=1), sums.max(axis=1)):
                names[i], scores[i] = self.model.languages[best], float(min(share, 1.0))
        return names, scores


def held_out() -> Column:
    """A fixed quarter of the documents, by doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, per_language: int = 250, chars: int = 700) -> list[tuple[str, str]]:
    """A bounded sample of labelled text outside the held-out quarter.

    About ``per_language`` documents of each language are taken by a hash of
    their text, and from each a stretch of ``chars`` characters.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    counts = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])[F.col("lang")]
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - chars, F.lit(1))) + 1
    rows = (known.where(draw < share).select(F.substring("text", start.cast("int"), F.lit(chars)), "lang")
            .limit(2 * per_language * len(counts)))
    return sorted(tuple(r) for r in rows.collect())


def with_language(docs: DataFrame, model: Model, slice_chars: int = 3_000_000) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1); columns of these names are replaced.

    Only ``text`` is looked at. Null texts and texts without a letter get
    ``und`` and 0, as does everything if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is that of the feature table
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = held(("labeller", shared), lambda: Labeller(shared.value))
        for batch in batches:
            texts = batch["text"].to_pylist()
            # Slices of similar work, of at least one text each.
            slice_of = np.cumsum([len(t or "") for t in texts]) // slice_chars
            cuts = [*np.flatnonzero(np.diff(slice_of, prepend=-1)), len(texts)]
            found = [labeller.documents(texts[a:b]) for a, b in zip(cuts, cuts[1:])]
            names, scores = ([x for part in found for x in part[i]] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(run, schema)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, lang_pred and score, as :func:`with_language` gives them."""
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return with_language(rows, model).select("doc_id", "held_out", "lang_pred", "score")
