"""Forecast each asset's volatility over the next ten minutes.

Regresses the next bucket's log volatility on the log volatility of the current bucket, the last
hour and the last day, following Corsi's heterogeneous autoregressive (HAR) model (2009).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import DAY, HOUR, MINUTE, floor_to, duration_micros
from tickflow.models.linear import fit_linear, linear_score, save
from tickflow.models.splits import split_by_time
from tickflow.operators.market import MAX_RETURN
from tickflow.operators.series import slice_with_overlap, drop_overlap_rows
from tickflow.sources.workspace import Workspace

BUCKET = 10 * MINUTE
MIN_RETURNS = 5
FEATURES = ("level", "hour_level", "day_level")

# Added before taking logarithms to avoid log(0) when the price is constant.
_FLOOR = 1e-5


def build_volatility_features(returns: DataFrame) -> DataFrame:
    """Compute `current_vol` and `FEATURES` per bucket, plus `next_vol` and `label` where available.

    Bad quotes are included in the reported volatilities but excluded from the log-volatility
    features and label, since a single bad quote does not predict the next ten minutes.
    """
    squared_return = F.col("ret") * F.col("ret")
    clean_variance = F.coalesce(
        F.avg(F.when(F.abs("ret") <= MAX_RETURN, squared_return)), F.lit(0.0)
    )
    buckets = (
        returns.groupBy("id", floor_to("minute_start", BUCKET).alias("bucket_start"))
        .agg(
            F.count("*").alias("n"),
            F.sqrt(F.avg(squared_return)).alias("current_vol"),
            F.ln(F.sqrt(clean_variance) + _FLOOR).alias("level"),
        )
        .filter(F.col("n") >= MIN_RETURNS)
    )
    sliced, window = slice_with_overlap(
        buckets, ["id"], "bucket_start", 30 * DAY, back=DAY, ahead=BUCKET
    )
    next_bucket_window = window.rangeBetween(
        duration_micros(BUCKET), duration_micros(BUCKET)
    )
    window_cols = {
        "hour_level": F.avg("level").over(
            window.rangeBetween(-duration_micros(HOUR), 0)
        ),
        "day_level": F.avg("level").over(window.rangeBetween(-duration_micros(DAY), 0)),
        "next_vol": F.max("current_vol").over(next_bucket_window),
        "label": F.max("level").over(next_bucket_window),
    }
    return drop_overlap_rows(sliced.withColumns(window_cols))


def train(examples: DataFrame) -> PipelineModel:
    """Fit the regression. Light regularisation keeps it solvable when features are collinear."""
    return fit_linear(
        LinearRegression(solver="normal", regParam=0.001), examples, FEATURES
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `forecast_vol`, the predicted volatility of the next bucket."""
    forecast = F.greatest(F.exp(linear_score(model)) - _FLOOR, F.lit(0.0))
    return features.withColumn("forecast_vol", forecast)


def backtest(returns: DataFrame, workspace: Workspace, model_path: str) -> DataFrame:
    """Train on the earlier buckets, save the model, and forecast from the later ones.

    If the training set is empty, no model is saved and the forecast defaults to `current_vol`.
    """
    examples = workspace.keep(
        build_volatility_features(returns).filter(F.col("next_vol").isNotNull())
    )
    train_df, test_df = split_by_time(examples, "bucket_start")
    if train_df.isEmpty():
        scored = test_df.withColumn("forecast_vol", F.col("current_vol"))
    else:
        model = train(train_df)
        save(model, model_path)
        scored = score(model, test_df)
    return scored.select(
        "id", "bucket_start", "current_vol", "next_vol", "forecast_vol"
    )
