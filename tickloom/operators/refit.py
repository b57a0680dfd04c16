"""Rolling refits: a forest refitted at each cycle on the trailing sessions known then.

Each refit is an ordinary distributed MLlib fit over a filtered slice of one
day-partitioned feature table, so no training set ever passes through the driver
or a single task.  Refits are independent, so several run concurrently as
separate Spark jobs; each writes its predictions to its own folder, and a
rerun skips refits whose folder is complete (a crashed backtest resumes).

Look-ahead rules: a training row's label is the next bar's return, known only
once that next bar has closed, so a refit at time T keeps rows whose next bar
closes at or before T; the trailing sessions are the last ``sessions`` New
York trading dates with a bar closed by T.  Scoring at T uses the bars that
close in [T, next refit), whose features use closed bars only.

Vendors revise bars later on.  Given all ``downloads``, each refit sees the values
known at its time: the latest download by then of every bar that had closed, and the
first download of the bars that it scores.
"""

from __future__ import annotations

import bisect
import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.calendar import ny_date
from tickloom.functions.prices import nan_to_null
from tickloom.operators import model as m
from tickloom.operators.indicators import add_features, forward
from tickloom.plans.common import write_by_day
from tickloom.session import fresh_path

BAR_MINUTES = 15
TRAILING_SESSIONS = 5
MAX_PARALLEL_FITS = 32


def _bar_close(c: str = "bar_ts"):
    return F.col(c) + F.expr(f"INTERVAL {BAR_MINUTES} MINUTES")


def refit_features(bars: DataFrame) -> DataFrame:
    """Features plus the refit bookkeeping columns: cycle_ts (the bar's close),
    label_ts (when the label is known: the next bar's close) and the trading day."""
    feats = add_features(bars)
    return (feats.withColumn("cycle_ts", _bar_close())
            .withColumn("label_ts", forward("bar_ts") + F.expr(f"INTERVAL {BAR_MINUTES} MINUTES"))
            .withColumn("day", ny_date("bar_ts")))


# Trading days before the trailing sessions that are read for the indicators of their first bars.
CONTEXT_DAYS = 4
_VALUES = ("open", "high", "low", "close", "volume")


def known_features(downloads: DataFrame, windows: list[tuple]) -> DataFrame:
    """Features of every refit's bars as they were known then, with its ``refit_id`` and ``is_known``.

    ``windows`` has (refit_id, first bar time, refit time, next refit time or None) of each refit: a
    calendar, which doesn't grow with the bars.  A bar is known if it had been downloaded by the refit.
    """
    calendar = downloads.sparkSession.createDataFrame(windows, "refit_id int, since timestamp, refit_at timestamp, next_at timestamp")
    rows = downloads.join(F.broadcast(calendar), (F.col("bar_ts") >= F.col("since")) & (F.col("next_at").isNull() | (_bar_close() < F.col("next_at"))))
    known = F.col("fetched_ts") <= F.col("refit_at")
    age = F.unix_micros("fetched_ts")
    order = F.struct(known, F.when(known & (_bar_close() <= F.col("refit_at")), age).otherwise(-age))
    bars = (rows.groupBy("refit_id", "symbol", "bar_ts").agg(F.max_by(F.struct(*_VALUES), order).alias("_v"), F.max(known).alias("is_known"))
            .select(F.struct("refit_id", "symbol").alias("symbol"), "bar_ts", "is_known",
                    *[(F.col(f"_v.{c}") if c == "volume" else nan_to_null(f"_v.{c}")).alias(c) for c in _VALUES]))
    # A label counts as known once the next bar is.
    feats = refit_features(bars).withColumn("is_known", F.col("is_known") & F.coalesce(forward("is_known"), F.lit(False)))
    return feats.withColumn("refit_id", F.col("symbol.refit_id")).withColumn("symbol", F.col("symbol.symbol"))


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def rolling_refit(spark: SparkSession, bars: DataFrame, out_path: str,
                  sessions: int = TRAILING_SESSIONS, refit_every: int | None = 1,
                  parallel_fits: int | None = None, num_trees: int = m.NUM_TREES,
                  seed: int = m.SEED, max_depth: int = m.MAX_DEPTH, downloads: DataFrame | None = None) -> DataFrame:
    """Refit at every ``refit_every``-th cycle and score the bars up to the next refit.

    With ``refit_every=None`` the forest is refitted once per session, at its first cycle.

    Returns ``refit_ts, symbol, bar_ts, cycle_ts, close, predicted_return, fwd_ret,
    train_rows`` read back from ``out_path`` (one folder per refit).

    ``parallel_fits`` refits are submitted at once (default: twice the cluster's
    default parallelism, at most ``MAX_PARALLEL_FITS``).  Small fits are bound by
    per-job scheduling, so overlapping them keeps the executors busy; the cap
    keeps the driver's thread count and scheduler queue bounded on a large cluster.

    With ``downloads`` (all copies of the bars with their ``fetched_ts``) refits and scores use what
    was known at the time, and only ``fwd_ret`` comes from the final ``bars``.
    """
    if parallel_fits is None:
        parallel_fits = min(MAX_PARALLEL_FITS, 2 * spark.sparkContext.defaultParallelism)
    # The feature table is written once, partitioned by trading day, so each
    # refit reads only its trailing sessions and the day it scores (partition
    # pruning): a refit's I/O is bounded by its window, not by the history.
    feats_path = fresh_path(spark, "refit_features")
    computed = refit_features(bars)
    write_by_day(computed, feats_path)
    feats = spark.read.schema(computed.schema).parquet(feats_path)

    # The calendar of cycles and trading dates: one row per bar time / per date,
    # bounded by the length of the history, not by symbols or prints.
    cycles = [r[0] for r in feats.select("cycle_ts").distinct().orderBy("cycle_ts").collect()]
    day_close = {r[0]: r[1] for r in feats.groupBy("day").agg(F.min("cycle_ts")).collect()}
    days = sorted(day_close)
    first_close = [day_close[d] for d in days]
    refits = first_close if refit_every is None else cycles[::refit_every]

    if downloads is not None:
        windows = []
        for i, t in enumerate(refits):
            first = first_close[max(0, bisect.bisect_right(first_close, t) - sessions - CONTEXT_DAYS)]
            windows.append((i, first - dt.timedelta(minutes=BAR_MINUTES), t, refits[i + 1] if i + 1 < len(refits) else None))
        known_path = fresh_path(spark, "known_features")
        known_features(downloads, windows).write.partitionBy("refit_id").parquet(known_path)
        then = spark.read.parquet(known_path)
        trained = m.training_rows(then).where("is_known")
        realised = feats.select("symbol", "bar_ts", "fwd_ret")

    complete = m.training_rows(feats)
    scorable = m.scoring_rows(feats)
    # Training-row counts per (day, label time): one small table for the whole
    # calendar, so each refit knows its size without a counting job of its own.
    # Kept per day as label times with running totals, so a refit's count is one
    # binary search per window day rather than a scan of the whole calendar.
    per_day: dict = {}
    for d, lt, c in sorted((r[0], r[1], r[2]) for r in
                           complete.groupBy("day", "label_ts").count().collect()):
        times, totals = per_day.setdefault(d, ([], []))
        times.append(lt)
        totals.append((totals[-1] if totals else 0) + c)

    def rows_for(window_days, t) -> int:
        n = 0
        for d in window_days:
            times, totals = per_day.get(d, ((), ()))
            k = bisect.bisect_right(times, t)
            n += totals[k - 1] if k else 0
        return n

    def run(i: int) -> None:
        t = refits[i]
        t_next = refits[i + 1] if i + 1 < len(refits) else None
        target = f"{out_path}/refit_id={i:06d}"
        if _done(spark, target):
            return
        known = bisect.bisect_right(first_close, t)
        window_days = days[max(0, known - sessions):known]
        if not window_days:
            return
        in_window = F.col("day").isin(window_days) & (F.col("label_ts") <= F.lit(t))
        train = complete.where(in_window) if downloads is None else trained.where(in_window & (F.col("refit_id") == i))
        n = rows_for(window_days, t) if downloads is None else train.count()
        if n == 0:
            return
        model = m.fit_forest(train, num_trees=num_trees, seed=seed, max_depth=max_depth)
        # A bar closing at or after t lies on the day holding t or later (one day of
        # slack for bars that close after midnight); one closing before t_next lies on
        # a day whose first close precedes t_next.
        score = scorable.where((F.col("day") >= F.lit(days[max(0, known - 2)]))
                               & (F.col("cycle_ts") >= F.lit(t)))
        if t_next is not None:
            last_day = days[max(0, bisect.bisect_left(first_close, t_next) - 1)]
            score = score.where((F.col("day") <= F.lit(last_day)) & (F.col("cycle_ts") < F.lit(t_next)))
        if downloads is not None:
            own = m.scoring_rows(then).where((F.col("refit_id") == i) & (F.col("cycle_ts") >= F.lit(t)))
            score = own.drop("fwd_ret").join(realised, ["symbol", "bar_ts"], "left")
        preds = m.predict_returns(model, score).select(
            F.lit(t).cast("timestamp").alias("refit_ts"), "symbol", "bar_ts", "cycle_ts", "close",
            "predicted_return", "fwd_ret", F.lit(n).cast("long").alias("train_rows"))
        preds.write.mode("overwrite").parquet(target)

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        list(pool.map(run, range(len(refits))))
    return spark.read.parquet(out_path).drop("refit_id")
