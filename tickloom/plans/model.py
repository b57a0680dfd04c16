"""Model jobs: fit the return forest, score bars, rank signals, backtest refits.

The forest is refitted from the feature table; training rows stay on the
executors (MLlib aggregates split statistics), and the fitted model is saved
under the shared folder so scoring jobs can load it.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import read_table
from tickloom.operators import model as m
from tickloom.operators.indicators import add_features
from tickloom.operators.ranking import top_k
from tickloom.plans.common import load_features, load_tick_bars
from tickloom.plans.features import default_filled_rows, newest_complete_rows
from tickloom.session import ensure_checkpoint_dir, fresh_path, table_path_for

PICKS = 3


def fit_and_save(spark: SparkSession, tables_dir: str, feats: DataFrame | None = None,
                 name: str = "return_forest") -> tuple[RandomForestRegressionModel, DataFrame, DataFrame]:
    """Fit the pooled forest on all complete feature rows and save it.

    Returns (model, training rows, features).  The features are checkpointed to
    the shared folder once: sizing the fit, the fit's own passes and any scoring
    of the returned frames read them back instead of rebuilding bars and
    indicators each time, and a lost executor does not send the job back to the
    raw tables.
    """
    feats = load_features(spark, tables_dir) if feats is None else feats
    ensure_checkpoint_dir(spark)
    feats = feats.checkpoint(eager=True)
    train = m.training_rows(feats)
    model = m.fit_forest(train)
    model.write().overwrite().save(table_path_for(spark, tables_dir, name))
    return model, train, feats


def load_model(spark: SparkSession, tables_dir: str, name: str = "return_forest") -> RandomForestRegressionModel:
    return RandomForestRegressionModel.load(table_path_for(spark, tables_dir, name))


def fit_return_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest (100 trees, seed 42, every feature at each split) and report
    training rows, trees and in-sample mean squared error."""
    model, train, _ = fit_and_save(spark, tables_dir)
    scored = m.predict_returns(model, train)
    err = m.mean_squared_error(scored)
    return err.select(F.col("rows").cast("long").alias("rows"),
                      F.lit(model.getNumTrees).cast("int").alias("trees"),
                      F.col("mse").alias("train_mse"))


def predict_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted next-bar return for every bar with all five features (label not needed)."""
    _, _, feats = fit_and_save(spark, tables_dir)
    model = load_model(spark, tables_dir)
    scored = m.predict_returns(model, m.scoring_rows(feats))
    return scored.select("symbol", "bar_ts", "predicted_return")


def rank_by_forest(model, rows: DataFrame, k: int = PICKS, handle_invalid: str = "error") -> DataFrame:
    scored = m.predict_returns(model, rows, handle_invalid=handle_invalid)
    return top_k(scored, "predicted_return", k).select("symbol", "bar_ts", "close", "predicted_return", "rank")


def rank_signals(bars: DataFrame, k: int = PICKS, as_of=None, per_symbol: bool = True,
                 mode: str = "corrected", model_path: str | None = None) -> DataFrame:
    """Which k symbols have the highest predicted next-bar return?

    * ``as_of``: use only bars closed by then, and train only on rows whose label
      bar has also closed (no look-ahead).
    * ``per_symbol``: score each symbol's newest complete bar; otherwise score the
      complete rows at the single latest bar time (lagging symbols drop out).
    * ``mode="reference"``: score as the original scorer did -- each symbol's row at
      the latest complete bar time with return 0, SMA = close, momentum 0 and the
      band width missing.
    """
    from tickloom.plans.features import training_rows_as_of

    if as_of is not None:
        bars = bars.where(F.col("bar_ts") + F.expr("INTERVAL 15 MINUTES") <= F.lit(as_of).cast("timestamp"))
    # Sizing the fit, its passes and scoring all read the features: build them once.
    ensure_checkpoint_dir(bars.sparkSession)
    feats = add_features(bars).checkpoint(eager=True)
    train = training_rows_as_of(bars, as_of) if as_of is not None else m.training_rows(feats)
    model = m.fit_forest(train)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    if mode == "reference":
        return rank_by_forest(model, default_filled_rows(feats), k, handle_invalid="keep")
    if per_symbol:
        rows = newest_complete_rows(feats)
    else:
        scorable = m.scoring_rows(feats)
        latest = feats.agg(F.max("bar_ts").alias("_latest"))
        rows = scorable.join(F.broadcast(latest), scorable.bar_ts == latest._latest).drop("_latest")
    return rank_by_forest(model, rows, k)


def signal_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all complete rows, score each symbol's newest complete bar, return the top three."""
    from tickloom.plans.common import load_current_bars

    return rank_signals(load_current_bars(spark, tables_dir),
                        model_path=table_path_for(spark, tables_dir, "return_forest"))


def reference_mode_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original scorer: the forest applied to each symbol's default-filled row at the
    latest complete bar time (return 0, SMA = close, momentum 0, band width missing)."""
    from tickloom.plans.common import load_current_bars

    return rank_signals(load_current_bars(spark, tables_dir), mode="reference",
                        model_path=table_path_for(spark, tables_dir, "return_forest"))


def tick_signal_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minimum slice from trade prints: prints -> 15-minute bars -> features -> forest ->
    the three symbols with the highest predicted next-bar return."""
    feats = add_features(load_tick_bars(spark, tables_dir))
    model, _, feats = fit_and_save(spark, tables_dir, feats, name="tick_return_forest")
    return rank_by_forest(model, newest_complete_rows(feats))


def refit_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the forest refitted at each session's first cycle on the trailing five sessions."""
    from tickloom.operators.refit import rolling_refit
    from tickloom.plans.common import load_current_bars

    return rolling_refit(spark, load_current_bars(spark, tables_dir), fresh_path(spark, "session_refits"), refit_every=None,
                         downloads=read_table(spark, tables_dir, "bar_history"))


def session_refit_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Once per session, refit on the trailing five sessions known then and score the bars
    up to the next refit: one row per scored bar with its refit time."""
    return refit_predictions(spark, tables_dir).select(
        "refit_ts", "symbol", "bar_ts", "close", "predicted_return", "fwd_ret", "train_rows")


def session_refit_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of rolling-refit predictions against the realised next-bar
    return, per refit and overall (``refit_ts`` NULL)."""
    preds = refit_predictions(spark, tables_dir).where(F.col("fwd_ret").isNotNull())
    err = F.pow(F.col("fwd_ret") - F.col("predicted_return"), 2)
    per = preds.groupBy("refit_ts").agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mse"))
    overall = preds.agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mse")).select(
        F.lit(None).cast("timestamp").alias("refit_ts"), "rows", "mse")
    return per.unionByName(overall)


def session_forest_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paper-trading history with the refitted forest: each session cycle's top three
    predicted returns, bought at the cycle and sold 883 s later at the last prints."""
    from tickloom.plans.common import load_prices
    from tickloom.plans.ranking import price_picks, session_picks

    preds = refit_predictions(spark, tables_dir).select(
        "cycle_ts", "symbol", F.col("predicted_return").alias("score"))
    picks = session_picks(preds).select("cycle_ts", "symbol", "rank", "score")
    priced = price_picks(picks, load_prices(spark, tables_dir))
    return priced.select("cycle_ts", "symbol", "rank", F.col("score").alias("predicted_return"),
                         "buy_price", "sell_ts", "sell_price", "profit")
