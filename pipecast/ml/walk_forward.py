"""Walk-forward evaluation: refit the win model at each fiscal quarter on what was known then.

One pass over the snapshot history adds to each open row when its deal first closed, when it
was first won and what its creation date was taken to be at any time. The training set of a
cut-off is then a filter on that table, in which no later row has a say.
"""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecast import config
from pipecast.functions import stage_probability
from pipecast.ml import features as feat
from pipecast.ml.models import fit_logistic, win_probability
from pipecast.operators import metrics
from pipecast.operators import snapshots as snap
from pipecast.sources import write_table

FITS_AT_ONCE = 5


def quarter_starts(first: dt.date, last: dt.date, year_end_month: int = 1) -> list[dt.date]:
    """First days of the fiscal quarters that begin after ``first`` and no later than ``last``."""
    months = [first.year * 12 + first.month + k for k in range((last.year - first.year) * 12 + last.month - first.month + 1)]
    starts = [dt.date(m // 12, m % 12 + 1, 1) for m in months if (m % 12 - year_end_month) % 3 == 0]
    return [d for d in starts if d <= last]


def rows_with_history(rollup: DataFrame) -> DataFrame:
    """Labelled open rows (with ``product_counts``) and what tells their deal's state at any date.

    ``first_won`` and ``first_closed`` are upload dates; ``creations`` lists the creation dates
    given for the deal, each with the first upload date that gave it.
    """
    status, date = F.col("status"), F.col("upload_date")
    creations = rollup.groupBy("opportunity_name", "created").agg(
        F.min("upload_date").alias("since"),
        F.min(F.when(status == config.WON, date)).alias("won"),
        F.min(F.when(status != config.OPEN, date)).alias("closed"),
    )
    deals = creations.groupBy("opportunity_name").agg(
        F.min("won").alias("first_won"), F.min("closed").alias("first_closed"), F.collect_list(F.struct("created", "since")).alias("creations"))
    return snap.labelled_open_rows(snap.annotate_history(rollup), keep_product_counts=True).join(deals, "opportunity_name")


def training_rows(rows: DataFrame, cutoff: dt.date) -> DataFrame:
    """The labelled rows as they would come from uploads before ``cutoff`` alone."""
    known = F.filter("creations", lambda c: c["since"] < F.lit(cutoff))
    created = F.array_min(F.transform(known, lambda c: c["created"]))
    return rows.where((F.col("upload_date") < F.lit(cutoff)) & (F.col("first_closed") < F.lit(cutoff))).withColumns({
        "label": F.coalesce(F.col("first_won") < F.lit(cutoff), F.lit(False)).cast("int"),
        "timediff_since_create": F.datediff("upload_date", created),
    })


def _is_scored(cutoff: dt.date, following: dt.date) -> Column:
    date = F.col("upload_date")
    return (date >= F.lit(cutoff)) & (date < F.lit(following)) & (F.col("first_closed") >= F.lit(cutoff))


def _scores(rows: DataFrame, cutoff: dt.date, following: dt.date) -> DataFrame:
    """Rows of one quarter, scored by the model fitted at its start."""
    train = training_rows(rows, cutoff)
    encoder = feat.fit_win_features(train, ranges := feat.collect_ranges(feat.numeric_feature_ranges(train)))
    model = fit_logistic(feat.win_features(encoder, train, ranges))
    scored = win_probability(model, feat.win_features(encoder, rows.where(_is_scored(cutoff, following)), ranges))
    return scored.select(F.lit(cutoff).alias("cutoff"), "label", "probability", stage_probability("stage").alias("stage_probability"))


def walk_forward(rollup: DataFrame, base: str, year_end_month: int = 1) -> DataFrame:
    """Per fiscal quarter start: AUC of a win model fitted on what was known then, and of the stage rule.

    Both are taken over the quarter's open rows of deals that had not closed before it. Quarters
    without such rows, or whose training rows have one label only, are left out. Work tables
    go to ``base``.
    """
    rows = write_table(rows_with_history(rollup), f"{base}/rows_with_history")
    span = rows.agg(F.min("upload_date"), F.max("upload_date")).first()
    starts = quarter_starts(span[0], span[1], year_end_month) if span[0] else []
    quarters = list(zip(starts, [*starts[1:], dt.date.max], strict=True))
    closed, won = F.col("first_closed"), F.col("first_won")
    counts = []
    for k, (cutoff, following) in enumerate(quarters):
        known = (F.col("upload_date") < F.lit(cutoff)) & (closed < F.lit(cutoff))
        counts += [F.count_if(known).alias(f"train_{k}"), F.count_if(known & (won < F.lit(cutoff))).alias(f"won_{k}"),
                   F.count_if(_is_scored(cutoff, following)).alias(f"scored_{k}")]
    found = rows.agg(F.lit(0), *counts).first()
    usable = [(k, *q) for k, q in enumerate(quarters) if 0 < found[f"won_{k}"] < found[f"train_{k}"] and found[f"scored_{k}"]]
    spark = rows.sparkSession
    sizes = spark.createDataFrame([(cutoff, found[f"train_{k}"]) for k, cutoff, _ in usable], "cutoff date, n_train long")
    # A fit is many small jobs, so several at a time keep the cluster busy.
    with ThreadPool(FITS_AT_ONCE) as pool:
        pool.map(lambda q: write_table(_scores(rows, q[1], q[2]), f"{base}/scores/quarter={q[0]}"), usable)
    if not usable:
        return sizes.select("*", *[F.lit(0).cast(t).alias(c) for c, t in (("n_scored", "long"), ("n_won", "long"), ("model_auc", "double"), ("rule_auc", "double"))])
    scores = spark.read.parquet(f"{base}/scores")
    aucs = [metrics.roc_auc(scores, score=s, by=["cutoff"]).select("cutoff", F.col("auc").alias(name))
            for s, name in (("probability", "model_auc"), ("stage_probability", "rule_auc"))]
    totals = scores.groupBy("cutoff").agg(F.count("*").alias("n_scored"), F.sum("label").alias("n_won"))
    return sizes.join(totals, "cutoff").join(aucs[0], "cutoff", "left").join(aucs[1], "cutoff", "left")
