"""Score documents for quality with two classifiers that teach each other (co-training).

One classifier sees only a text, its words and what it looks like, the other only a page's
metadata. In each round, both label all documents that nobody has labelled, and what one of
them is sure of becomes training data of the other. Labelled rows that neither was trained on turn
their scores into probabilities, which are then combined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipecast.llm.blocks import blocks
from pipecast.session import checkpoint_root, new_work_path

#: Kinds of bytes: lower case, capitals, digits, spaces, line ends, non-ASCII, sentence marks, other signs.
_KIND = np.full(256, 7, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[9, 32]], _KIND[[10, 13]], _KIND[128:] = 0, 1, 2, 3, 4, 5
_KIND[[ord(c) for c in ".,;:'\"?()-"]] = 6
#: Words are counted by hash in so many places, and sources in so many groups.
WORD_SLOTS = 128
SOURCE_GROUPS = 1024


@dataclass(frozen=True)
class CoTraining:
    """Settings of a fit.

    At most about ``labelled_rows`` labels are used, and ``taught_rows`` of the rows that one
    view is sure of teach the other, as many from each group of sources where there are
    enough. All documents without a label are asked in every round.
    """

    labelled_rows: int = 20_000
    taught_rows: int = 20_000
    rounds: int = 3
    sure: float = 0.98
    threshold: float = 0.5


def _looks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append ``looks``: how often each kind of byte follows each other one, word variety, lengths and hashed words."""
    for block in blocks(batches):
        n, size = len(block.bounds) - 1, np.diff(block.bounds)
        kind, owner = _KIND[block.data], np.repeat(np.arange(n), size)
        pair = owner[1:] * 64 + kind[:-1] * 8 + kind[1:]
        same = owner[1:] == owner[:-1]
        pairs = np.bincount(pair[same], minlength=64 * n).reshape(n, 64) / np.maximum(size - 1, 1)[:, None]
        word, of, first = block.words()
        distinct = _distinct(word, of)
        words = np.diff(first)
        variety = np.bincount(distinct, minlength=n) / np.maximum(words, 1) ** 0.9
        slot = of * WORD_SLOTS + (word % np.uint64(WORD_SLOTS)).astype(np.int64)
        hashed = np.bincount(slot, minlength=WORD_SLOTS * n).reshape(n, WORD_SLOTS) / np.maximum(words, 1)[:, None]
        table = np.column_stack([np.sqrt(pairs), variety, np.log1p(words) / 10, size / np.maximum(words, 1) / 50, np.sqrt(hashed)]).astype(np.float32)
        looks = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * table.shape[1], table.ravel())
        yield pa.RecordBatch.from_arrays([*block.batch.columns, looks], names=[*block.batch.schema.names, "looks"])


def _distinct(word: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The owner of each distinct (owner, word)."""
    order = np.argsort((word >> np.uint64(20)) | (owner.astype(np.uint64) << np.uint64(44)))
    word, owner = word[order], owner[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
    return owner[new]


def _looked_at(docs: DataFrame) -> DataFrame:
    """Every document as ``row`` (all columns but the text), ``text`` and ``looks``."""
    inner = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")
    return inner.mapInArrow(_looks, T.StructType([*inner.schema.fields, T.StructField("looks", T.ArrayType(T.FloatType()))]))


def _with_views(seen: DataFrame) -> DataFrame:
    """Add both views, ``_text`` and ``_page``, to rows with ``row`` and ``looks``."""
    size = F.floor(F.log2(F.coalesce(F.col("row.n_chars"), F.lit(0)) + 1)).cast("string")
    seen = seen.withColumns({"source": F.coalesce("row.source", F.lit("")), "lang": F.coalesce("row.lang", F.lit("")), "size": size})
    hasher = FeatureHasher(inputCols=["source", "lang", "size"], outputCol="_page", numFeatures=1024)
    return hasher.transform(seen.withColumn("_text", array_to_vector("looks"))).drop("source", "lang", "size", "looks")


def _some(rows: DataFrame, most: int) -> DataFrame:
    """A repeatable choice of about ``most`` rows by the hash of their id."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def _log_odds(model, view: str) -> Column:
    return vector_to_array(F.col(f"_raw{view}"))[1]


class QualityModel:
    """Two fitted views with their calibration."""

    def __init__(self, views: dict, calibration: dict, prior: float, threshold: float) -> None:
        self.views, self.calibration, self.prior, self.threshold = views, calibration, prior, threshold

    def score(self, docs: DataFrame) -> DataFrame:
        """Add text_score, page_score, score (0 to 1, higher: better) and ``keep`` to every document."""
        added = ["text_score", "page_score", "score", "keep"]
        out = PipelineModel(list(self.views.values())).transform(_with_views(_looked_at(docs.drop(*added))))
        odds = {v: self.calibration[v][0] * _log_odds(m, v) + self.calibration[v][1] for v, m in self.views.items()}
        chance = lambda x: 1 / (1 + F.exp(-x))
        score = chance(odds["_text"] + odds["_page"] - self.prior)
        return out.select(
            *[F.col("text" if c == "text" else f"row.`{c}`") for c in docs.columns if c not in added], chance(odds["_text"]).alias("text_score"),
            chance(odds["_page"]).alias("page_score"), score.alias("score"), (score >= self.threshold).alias("keep"))


def _taught(asked: DataFrame, settings: CoTraining) -> DataFrame:
    """Rows of ``asked`` that one view is sure of, with that ``label``, for the other view to learn (``learner``)."""

    def lesson(teacher: str, learner: str) -> Column:
        p = vector_to_array(F.col(f"_p{teacher}"))[1]
        label = F.when(p >= settings.sure, 1.0).when(p <= 1 - settings.sure, 0.0)
        return F.struct(F.lit(learner).alias("learner"), label.alias("label"))

    group = F.pmod(F.xxhash64("row.source"), F.lit(SOURCE_GROUPS)).alias("group")
    lessons = F.explode(F.array(lesson("_text", "_page"), lesson("_page", "_text"))).alias("lesson")
    sure = asked.select("_text", "_page", group, F.xxhash64("row").alias("draw"), lessons).where("lesson.label is not null")
    sure = sure.select("_text", "_page", "group", "draw", "lesson.*")
    # A row for each group of sources, learner and label, however many documents there are.
    counts = sure.groupBy("group", "learner", "label").agg(F.count("*").alias("n")).checkpoint()
    cells = counts.groupBy("learner").agg(F.count("*").alias("cells"))
    share = counts.join(cells, "learner").select("group", "learner", "label", (settings.taught_rows / F.col("cells") / F.col("n")).alias("share"))
    drawn = F.pmod("draw", F.lit(1_000_000)) < F.col("share") * 1_000_000
    return sure.join(F.broadcast(share), ["group", "learner", "label"]).where(drawn).select("_text", "_page", "learner", "label").coalesce(8).checkpoint()


def fit_quality(docs: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()) -> QualityModel | None:
    """Fit on a bounded choice of ``docs`` (doc_id, text, source, lang, n_chars) and ``labels`` (doc_id, quality).

    Nulls in any column are values of their own; labels other than 0 and 1 are ignored, and of
    several labels for a document the lowest counts. Returns None if the labels lack a class.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    path = new_work_path(spark, "quality_views")
    _looked_at(docs.select("doc_id", "text", "source", "lang", "n_chars")).drop("text").write.parquet(path)
    chosen = F.broadcast(_some(known, settings.labelled_rows).withColumnRenamed("doc_id", "id"))
    rows = _with_views(spark.read.parquet(path)).join(chosen, F.col("row.doc_id") == F.col("id"), "left").drop("id")
    # A fifth of the labelled rows only serves to calibrate.
    part = F.pmod(F.xxhash64("row.doc_id", F.lit("held out")), F.lit(5)) == 0
    labelled = rows.where("label is not null").select("_text", "_page", "label", part.alias("held")).coalesce(8).checkpoint()
    held, pool = labelled.where("held"), labelled.where("not held")
    if any(x.agg(F.countDistinct("label")).first()[0] < 2 for x in (held, pool)):
        return None
    unknown, views, taught = rows.where("label is null"), {}, None
    for turn in range(settings.rounds):
        if turn:
            taught = _taught(PipelineModel(list(views.values())).transform(unknown), settings)
        for view in ("_text", "_page"):
            training = pool.select(view, "label")
            if taught:
                training = training.unionByName(taught.where(F.col("learner") == view).select(view, "label"))
            views[view] = LogisticRegression(
                featuresCol=view, labelCol="label", regParam=1e-4, maxIter=50, rawPredictionCol=f"_raw{view}",
                probabilityCol=f"_p{view}", predictionCol=f"_y{view}").fit(training)
    marked = PipelineModel(list(views.values())).transform(held.select("_text", "_page", "label"))
    calibration = {}
    for view, model in views.items():
        odds = marked.select("label", array_to_vector(F.array(_log_odds(model, view))).alias("odds"))
        line = LogisticRegression(featuresCol="odds", labelCol="label", regParam=1e-3).fit(odds)
        calibration[view] = (float(line.coefficients[0]), float(line.intercept))
    good = min(max(held.agg(F.avg("label")).first()[0], 1e-6), 1 - 1e-6)
    return QualityModel(views, calibration, float(np.log(good / (1 - good))), settings.threshold)


def score_quality(docs: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()) -> DataFrame:
    """Fit, then score every row of ``docs``. Without usable labels, all rows are kept with the score 0.5."""
    model = fit_quality(docs, labels, settings)
    if model:
        return model.score(docs)
    half = F.lit(0.5)
    return docs.withColumns({"text_score": half, "page_score": half, "score": half, "keep": F.lit(True)})
