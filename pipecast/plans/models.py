"""Model jobs of the forecasting study: split, encoders, class weights, the
logistic and neural win models, the days forest, the two-stage forecast, model
backtests and outlook, evaluation, grid search and the whole study."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast import config
from pipecast.functions import month_start, round_days
from pipecast.ml import features as feat
from pipecast.ml import forecast as fc
from pipecast.ml.split import group_holdout_split as _holdout
from pipecast.ml.walk_forward import walk_forward
from pipecast.operators import snapshots as snap
from pipecast.plans.study import rollup
from pipecast.session import new_work_path
from pipecast.sources import write_table


def _labelled_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.labelled_open_rows(snap.annotate_history(rollup(spark, data_dir)), keep_product_counts=True)


def _prepared_with_won(rolled: DataFrame, base: str) -> tuple[fc.PreparedData, DataFrame]:
    """Prepared rows and won ledger, both from one written history, so that the lines are rolled up once."""
    history = write_table(snap.annotate_history(rolled), f"{base}/history")
    return fc.prepare(snap.labelled_open_rows(history, keep_product_counts=True), base), snap.won_ledger(history)


def _prepared(spark: SparkSession, data_dir: str, name: str) -> fc.PreparedData:
    return _prepared_with_won(rollup(spark, data_dir), new_work_path(spark, name))[0]


def group_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """30% of labelled opportunities (seed 42) go to the test set, all rows together."""
    return _holdout(snap.labelled_open_rows(snap.annotate_history(rollup(spark, data_dir))))


def encoder_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels, ordinal codes and one-hot positions of the categorical features."""
    return feat.encoder_levels(snap.labelled_open_rows(snap.annotate_history(rollup(spark, data_dir))))


def numeric_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaling bounds of the numeric features and product counts."""
    return feat.numeric_feature_ranges(_labelled_with_counts(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights of the win label over all labelled rows."""
    return feat.balanced_class_weights(snap.labelled_open_rows(snap.annotate_history(rollup(spark, data_dir))))


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with split flag, win feature vector and targets, written as a table."""
    data = _prepared(spark, data_dir, "prepare_training_set")
    return data.rows.select(
        "row_id", "opportunity_name", "upload_date", "is_test", "label",
        "time_diff_to_close", "days_to_close", "features",
    )


def _test_scores(scored: DataFrame) -> DataFrame:
    return scored.select("opportunity_name", "upload_date", "label", "probability", "prediction")


def fit_logistic_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression (C = 1) scored on the test rows; the
    fitted model is saved beside the prepared data."""
    from pipecast.ml.models import win_probability

    data = _prepared(spark, data_dir, "fit_logistic_win_model")
    model = fc.fit_logistic_win_model(data, c=1.0)
    model.write().overwrite().save(f"{data.base}/logistic_model")
    return _test_scores(win_probability(model, data.test))


def fit_days_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-leaf forest for days to close, applied to every test row with the
    logistic model's predicted class; the forest is saved."""
    from pipecast.ml.models import win_probability

    data = _prepared(spark, data_dir, "fit_days_forest")
    days = fc.fit_days_model(data)
    scored = win_probability(fc.fit_logistic_win_model(data), data.test)
    out = fc.score_days(days, scored)
    return out.select("opportunity_name", "upload_date", F.col("prediction").alias("predicted_class"), "predicted_days")


def _two_stage(spark: SparkSession, data_dir: str, name: str):
    data = _prepared(spark, data_dir, name)
    days = fc.fit_days_model(data)
    classifier = fc.fit_logistic_win_model(data)
    return data, days, classifier, fc.two_stage("logistic_C1", classifier, data, days)


def two_stage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win class, probability and days to close for every test row."""
    _, _, _, out = _two_stage(spark, data_dir, "two_stage_forecast")
    return out.drop("row_id")


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload date: monthly and quarterly MAE of the guessed, weighted and
    unweighted forecasts of the two-stage model on the test cohort."""
    _, _, _, out = _two_stage(spark, data_dir, "model_backtest")
    won = snap.won_ledger(rollup(spark, data_dir))
    return write_table(fc.model_backtest(out, won), new_work_path(spark, "model_backtest_errors"))


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard row of the default logistic two-stage model."""
    _, _, _, out = _two_stage(spark, data_dir, "evaluate_model")
    won = snap.won_ledger(rollup(spark, data_dir))
    return fc.leaderboard(out, won)


def model_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly outlook from the deals open at the latest upload date: guessed by the
    stage rule, weighted and unweighted by the fitted two-stage model."""
    from pipecast.functions import stage_probability
    from pipecast.ml.models import win_probability

    data, days, classifier, _ = _two_stage(spark, data_dir, "model_revenue_outlook")
    annotated = snap.annotate_history(rollup(spark, data_dir))
    latest = annotated.agg(F.max("upload_date")).scalar()
    open_rows = annotated.filter((F.col("upload_date") == latest) & (F.col("status") == config.OPEN))
    open_rows = open_rows.withColumn("row_id", F.monotonically_increasing_id())
    open_rows = write_table(open_rows, f"{data.base}/latest_open_rows")
    encoded = data.win_encoder.transform(open_rows)
    scored = win_probability(classifier, encoded)
    with_class = feat.days_features(data.ordinal_encoder, scored, data.ranges, "prediction")
    raw = days.forest.predict(with_class, "row_id", "raw_days")
    rows = scored.join(raw, "row_id").withColumn("predicted_days", round_days("raw_days"))
    vol = F.col("volume").cast("double")
    p = stage_probability("stage")
    g = rows.filter(p.isNotNull() & F.col("expected_closing").isNotNull()).select(
        month_start(F.date_add("upload_date", F.col("expected_closing"))).alias("month"),
        (vol * p).alias("guessed"), F.lit(None).cast("double").alias("weighted"), F.lit(None).cast("double").alias("unweighted"),
    )
    m = rows.filter(F.col("predicted_days").isNotNull()).select(
        month_start(F.date_add("upload_date", F.col("predicted_days"))).alias("month"),
        F.lit(None).cast("double").alias("guessed"),
        (vol * F.col("probability")).alias("weighted"),
        F.when(F.col("probability") >= 0.5, vol).otherwise(F.lit(0.0)).alias("unweighted"),
    )
    return g.unionByName(m).groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("guessed", "weighted", "unweighted")]
    )


def walk_forward_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal quarter, the skill of a win model fitted on what was known at its start."""
    return walk_forward(rollup(spark, data_dir), new_work_path(spark, "walk_forward_win_model"))


def fit_mlp_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neural win classifier with the default settings (layers 100, 80, 60; relu;
    adam; L2 1e-4; early stopping) scored on the test rows; weights are saved."""
    from pipecast.ml import neural

    data = _prepared(spark, data_dir, "fit_mlp_win_model")
    spec = neural.NetworkSpec()
    fitted = neural.fit_networks(data.train, [spec], data.win_encoder.n_cat)
    pairs = [(spec.name, fitted[0])]
    neural.save_networks(spark, pairs, f"{data.base}/network")
    scores = neural.score_networks(data.test, pairs)
    out = data.test.select("row_id", "opportunity_name", "upload_date", "label").join(scores, "row_id")
    return out.select(
        "opportunity_name", "upload_date", "label", "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )


def _grid_leaderboard(data: fc.PreparedData, won: DataFrame, settings: fc.ForestSettings = fc.GENERATED_FOREST) -> DataFrame:
    from pipecast.ml import grid

    nn = grid.network_grid()
    lr = grid.logistic_grid()
    # The days forest needs no classifier, so both are fitted at once.
    with ThreadPool(1) as pool:
        days = pool.apply_async(fc.fit_days_model, (data,), {"settings": settings})
        scores = grid.grid_scores(data, nn, lr)
        scored = write_table(grid.scored_test_rows(data, days.get(), scores), f"{data.base}/scored_test_rows")
    entries = [e for e, _ in nn] + [e for e, _, _ in lr]
    board = fc.leaderboard(grid.grid_forecasts(scored, [e.model_id for e in entries]), won, scored)
    entries = grid.entries_table(data.rows.sparkSession, entries)
    return write_table(entries.join(board, "model_id", "left"), f"{data.base}/leaderboard")


def grid_search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 48 networks and 50 logistic entries against one shared days forest
    and write one leaderboard row of metrics per grid entry."""
    return _grid_leaderboard(*_prepared_with_won(rollup(spark, data_dir), new_work_path(spark, "grid_search_leaderboard")))


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family, the entries with the highest AUC and the lowest weighted and
    unweighted quarterly revenue error (earlier entries win ties)."""
    from pipecast.ml import grid

    return grid.best_models(grid_search_leaderboard(spark, data_dir))


def _stage_rule_row(data: fc.PreparedData, won: DataFrame) -> DataFrame:
    """The stage rule evaluated like a model on the same test rows."""
    from pipecast.functions import default_days, stage_probability

    test = data.test.select(
        F.lit("stage_rule").alias("model_id"), "row_id", "opportunity_name", "upload_date", "label",
        "time_diff_to_close", "stage", "volume", stage_probability("stage").alias("stage_probability"),
        "expected_closing",
    )
    rows = test.select(
        "*", F.col("stage_probability").alias("probability"),
        (F.col("stage_probability") >= 0.5).cast("int").alias("prediction"),
        default_days("stage").alias("predicted_days"),
    )
    return fc.leaderboard(rows, won).withColumn("family", F.lit("stage_rule")).withColumn("grid_pos", F.lit(0)).withColumn(
        "description", F.lit("Stage rule of thumb")
    )


def run_forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study for both datasets (the generated snapshot file and the cleaned
    export), each with its own forest settings: prepare features, fit the days
    forest, evaluate the stage rule, search the grid and write the results
    partitioned by dataset. Returns the best entries per dataset and family."""
    from pipecast.ml import grid
    from pipecast.plans.export import cleaned_export_table

    out_dir = new_work_path(spark, "run_forecast_study")
    datasets = {
        "generated": lambda: (rollup(spark, data_dir), fc.GENERATED_FOREST),
        "export": lambda: (snap.rollup_snapshots(cleaned_export_table(spark, data_dir)), fc.EXPORT_FOREST),
    }

    def studied(name: str) -> tuple[DataFrame, DataFrame]:
        rolled, settings = datasets[name]()
        data, won = _prepared_with_won(rolled, f"{out_dir}/work/{name}")
        board = _grid_leaderboard(data, won, settings)
        best = grid.best_models(board).withColumn("dataset", F.lit(name))
        board = board.unionByName(_stage_rule_row(data, won), allowMissingColumns=True)
        return board.withColumn("dataset", F.lit(name)), best

    # The datasets share nothing, so one's small jobs fill the cores that the other leaves idle.
    with ThreadPool(len(datasets)) as pool:
        boards, bests = zip(*pool.map(studied, datasets))
    all_boards = boards[0].unionByName(boards[1])
    write_table(all_boards, f"{out_dir}/leaderboard", partition_by=["dataset"])
    return write_table(bests[0].unionByName(bests[1]), f"{out_dir}/best_models", partition_by=["dataset"])
