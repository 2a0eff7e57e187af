"""Score texts for toxicity after undoing disguised spellings.

Writers hide words by swapping letters for signs (leetspeak), spacing letters out or
repeating them. Such a token is seen as the noisy output of a channel: a lattice holds the
letters that each sign may stand for, and the Viterbi algorithm picks the spelling that a
character language model of the whole corpus finds likeliest. A linear model then scores
the restored words and word beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipecast.llm.blocks import LOWER, blocks
from pipecast.session import checkpoint_root

#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou", "€": "e", "¡": "i", "(": "c"}
#: One letter or sign after another with separators between them.
_LETTER, _BETWEEN = r"(?:[^\W_]|[@$!|+*€¡(])", r"(?:[ ._\-]{1,3}|\*)"
_SPACED = re.compile(rf"(?<![^\W_]){_LETTER}(?:{_BETWEEN}{_LETTER}){{2,}}(?![^\W_])")
_PARTS = re.compile(rf"({_LETTER})(?:{_BETWEEN}|$)")
_RUNS = re.compile(r"[^\W\d_]+")
_SAME = re.compile(r"(.)\1*", re.S)
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_EDGES = ".,;:!?\"'()[]{}<>«»…-_"
#: Punctuation around a word that can't be a letter, and the log chance that a sign which can is punctuation there.
_BARE_EDGES = "".join(c for c in _EDGES if c not in SIGNS)
_PUNCTUATION = -5.0
#: Symbols of the language model: a word's edge, a to z, and four for other letters.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 4
_SIZE = 32
TOKENS_KEPT = 500_000


@dataclass(frozen=True)
class ToxicityFit:
    """Bounds of a fit; scores cover every row. ``labelled_rows`` are chosen by a hash of their id."""

    labelled_rows: int = 50_000
    features: int = 5_000
    threshold: float = 0.3


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each symbol after the three before it, from all texts of ``docs``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_SIZE**4, np.int64)
        for block in blocks(batches):
            s = np.concatenate([[0, 0, 0], _SYMBOL[LOWER[block.data]], [0]])
            seen += np.bincount(((s[:-3] * _SIZE + s[1:-2]) * _SIZE + s[2:-1]) * _SIZE + s[3:], minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["gram", "n"])

    grams = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(_SIZE**4, 0.05)
    counts[grams.gram] += grams.n
    counts = counts.reshape(-1, _SIZE)
    return np.log(counts / counts.sum(1, keepdims=True)).ravel().astype(np.float32)


@lru_cache(10_000)
def _option(text: str) -> tuple[str, tuple[int, ...]]:
    return text, tuple(int(_SYMBOL[c.encode()[-1]]) if c != " " else 0 for c in text)


@lru_cache(10_000)
def _options(letter: str, n: int, spaced: bool) -> list[tuple[str, tuple[int, ...]]]:
    """What ``n`` equal characters in a row may stand for."""
    letters = SIGNS.get(letter, letter if letter.isalpha() else " ")
    times = (1,) if letters == " " else (1, 2) if n > 2 else (n,)
    found = [x * k for x in letters for k in times]
    return [_option(x) for x in found + [" " + x for x in found] * spaced]


def restore(token: str, model: Sequence[float], spaced: bool = False) -> str:
    """The likeliest plain spelling of a token; ``spaced`` ones may be several words.

    Signs at its edges are letters or punctuation, whichever is likelier.
    """
    inner = token.strip(_EDGES)
    first = token.find(inner)
    last = first + len(inner)
    paths = {0: (0.0, "")}
    runs = [(_options(m[1], len(m[0]), spaced), m.end() <= first or m.start() >= last) for m in _SAME.finditer(token)]
    for options, edge in [*runs, ([_option(" ")], False)]:
        ahead = {at: (score + _PUNCTUATION, text) for at, (score, text) in paths.items()} if edge else {}
        for state, (score, text) in paths.items():
            for option, symbols in options:
                at, total = state, score
                for symbol in symbols:
                    gram = at * _SIZE + symbol
                    total += model[gram]
                    at = gram % _SIZE**3
                if at not in ahead or total > ahead[at][0]:
                    ahead[at] = (total, text + option)
        paths = ahead
    return max(paths.values())[1].strip()


class Reader:
    """Turns texts into words and word beginnings; remembers what each token gave."""

    def __init__(self, model: np.ndarray, wanted: set[str] | None = None) -> None:
        # Single values are read faster from a memoryview than from an array.
        self.model, self.wanted, self.known = memoryview(model), wanted, {}

    def _features(self, token: str, spaced: bool = False) -> tuple[str, ...]:
        core = token.strip(_BARE_EDGES)
        words = _RUNS.findall(core)
        if spaced or words and not SIGNS.keys().isdisjoint(core) or _REPEATED.search(core):
            words = words * (not spaced) + _RUNS.findall(restore(core, self.model, spaced))
        found = {x for w in words for x in (w, w[:4] + "-", w[:5] + "-", w[:6] + "-") if len(x) > 3}
        return tuple(found if self.wanted is None else found & self.wanted)

    def read(self, text: str) -> set[str]:
        text, out, known = text.lower(), set(), self.known
        if len(known) > TOKENS_KEPT:
            known.clear()
        for token in set(text.split()):
            features = known.get(token)
            if features is None:
                features = known[token] = self._features(token)
            if features:
                out.update(features)
        for run in _SPACED.findall(text):
            if any(map(str.isalnum, run)):
                out.update(self._features("".join(_PARTS.findall(run)), spaced=True))
        return out


@dataclass
class ToxicityModel:
    letters: np.ndarray
    weights: dict[str, float]
    intercept: float
    threshold: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` to every row of ``docs``; only ``text`` is read."""
        docs = docs.drop("score", "predicted")
        weights, intercept, letters = self.weights, self.intercept, self.letters

        def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = Reader(letters, set(weights))
            for block in blocks(batches):
                sums = [intercept + sum(weights[f] for f in reader.read(t or "")) for t in block.batch.column("text").to_pylist()]
                score = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -50, 50)))
                yield pa.RecordBatch.from_arrays([*block.batch.columns, pa.array(score)], names=[*block.batch.schema.names, "score"])

        out = docs.mapInArrow(rate, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
        return out.withColumn("predicted", (F.col("score") >= self.threshold).cast("int"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicityFit = ToxicityFit()) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Labels other than 0 and 1 and rows without an id are ignored; of several labels for a
    document the highest counts. If a class is missing, every text gets the same score:
    the share of toxic labels. Texts that are null count as empty.
    """
    checkpoint_root(docs.sparkSession)
    letters = letter_model(docs)
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    share = min(1.0, settings.labelled_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(letters)
        for block in blocks(batches):
            features = [list(reader.read(t or "")) for t in block.batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.batch.column("label"), pa.array(features, pa.list_(pa.string()))], names=["label", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text")
    rows = rows.mapInArrow(read, "label double, features array<string>").checkpoint()
    n = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = n.get(1.0, 0), n.get(0.0, 0)
    flat = float(np.log((bad + 0.5) / (good + 0.5)))
    in_bad, in_good = F.sum("label"), F.sum(1 - F.col("label"))
    lift = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    vocabulary = rows.select("label", F.explode("features").alias("f")).groupBy("f").agg(in_bad.alias("bad"), in_good.alias("good")).where(
        (F.col("bad") >= 3) & (lift > 1)).orderBy(F.desc(F.col("bad") * lift), "f").limit(settings.features)
    vocabulary = [r.f for r in vocabulary.collect()]
    if not bad or not good or not vocabulary:
        return ToxicityModel(letters, {}, flat, settings.threshold)
    counter = CountVectorizerModel.from_vocabulary(vocabulary, "features", "v").setBinary(True)
    line = LogisticRegression(featuresCol="v", labelCol="label", elasticNetParam=1.0, regParam=2e-4, maxIter=60, standardization=False).fit(counter.transform(rows).coalesce(8))
    weights = {f: float(w) for f, w in zip(vocabulary, line.coefficients.toArray(), strict=True) if w}
    return ToxicityModel(letters, weights, float(line.intercept), settings.threshold)
