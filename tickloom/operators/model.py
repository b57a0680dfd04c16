"""The return model: one regression forest pooled over all symbols.

Five features in fixed order (close, ret, sma_20, momentum_5, boll_width_30)
predict ``fwd_ret``, the next bar's return.  Symbol is not a feature and
nothing is scaled.  MLlib trains the forest data-parallel (level by level,
split statistics aggregated across executors), so training rows never pass
through the driver; only split decisions do.

MLlib's result depends on how rows are laid out across partitions, even with
a fixed seed, so the training set is repartitioned by key into a fixed number
of partitions and sorted within them before fitting.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.filters import drop_incomplete
from tickloom.schemas import FEATURE_COLUMNS

LABEL = "fwd_ret"
NUM_TREES = 100
SEED = 42
MAX_DEPTH = 5
# Partitions of every training set, unless a fit or this session setting names another number.  The
# trees depend on it, so it never follows the data; raise it for a large cluster.
TRAINING_PARTITIONS = 8
PARTITIONS_SETTING = "spark.tickloom.trainingPartitions"


def training_rows(features: DataFrame) -> DataFrame:
    """Rows usable for training: all five features and the label present and finite."""
    return drop_incomplete(features, [*FEATURE_COLUMNS, LABEL])


def scoring_rows(features: DataFrame) -> DataFrame:
    """Rows that can be scored: all five features present and finite."""
    return drop_incomplete(features, FEATURE_COLUMNS)


def assemble(df: DataFrame, handle_invalid: str = "error", out: str = "features", columns=FEATURE_COLUMNS) -> DataFrame:
    """Add the feature vector column in the fixed feature order."""
    va = VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid=handle_invalid)
    return va.transform(df)


def feature_array(df: DataFrame, out: str = "features") -> DataFrame:
    """The feature vector as ``array<double>``, for export and inspection."""
    return assemble(df, out="_vec").withColumn(out, vector_to_array("_vec")).drop("_vec")


def fit_forest(train: DataFrame, num_trees: int = NUM_TREES, seed: int = SEED,
               max_depth: int = MAX_DEPTH, partitions: int | None = None,
               key=("symbol", "bar_ts"), columns=FEATURE_COLUMNS) -> RandomForestRegressionModel:
    """Fit the pooled forest on complete training rows (every feature used at each split).

    ``columns`` are the features that it learns from.  Without ``partitions`` the session setting ``spark.tickloom.trainingPartitions`` decides.
    """
    partitions = partitions or int(train.sparkSession.conf.get(PARTITIONS_SETTING, str(TRAINING_PARTITIONS)))
    data = (assemble(train.select(*key, *FEATURE_COLUMNS, LABEL), columns=columns)
            .select(*key, "features", F.col(LABEL).alias("label"))
            .repartition(partitions, *key)
            .sortWithinPartitions(*key))
    rf = RandomForestRegressor(numTrees=num_trees, seed=seed, maxDepth=max_depth,
                               featureSubsetStrategy="all", featuresCol="features",
                               labelCol="label", predictionCol="prediction")
    return rf.fit(data)


def predict_returns(model: RandomForestRegressionModel, rows: DataFrame,
                    handle_invalid: str = "error", out: str = "predicted_return", columns=FEATURE_COLUMNS) -> DataFrame:
    """Rows plus the forest's predicted next-bar return.

    ``handle_invalid="keep"`` lets a missing feature through as NaN, which the
    trees route down a fixed branch (how the original scorer's default-filled
    rows are scored).
    """
    vec = model.getFeaturesCol()
    scored = model.transform(assemble(rows, handle_invalid=handle_invalid, out=vec, columns=columns))
    return scored.withColumnRenamed(model.getPredictionCol(), out).drop(vec)


def mean_squared_error(df: DataFrame, label: str = LABEL, prediction: str = "predicted_return") -> DataFrame:
    """One row: rows and mean of (label - prediction)^2."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"))
