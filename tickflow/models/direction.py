"""Predict the probability that an asset's price rises in the next minute."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import DAY, MINUTE, duration_micros
from tickflow.models.linear import fit_linear, linear_score, save
from tickflow.models.splits import split_by_time
from tickflow.operators.market import MAX_RETURN
from tickflow.operators.series import slice_with_overlap, drop_overlap_rows
from tickflow.sources.workspace import Workspace

FEATURES = ("move", "sign", "bad_quote", "previous_move", "previous_bad_quote", "drift")

# Typical magnitude of a one-minute return. Larger returns are scaled logarithmically.
_USUAL_RETURN = 0.001
_DRIFT_SPAN = 5 * MINUTE


def build_direction_features(returns: DataFrame) -> DataFrame:
    """Add `FEATURES` as of the end of each minute, and the `went_up` label where available.

    Bad quotes get a separate feature because they revert, whereas real moves tend to persist.
    """
    ret = F.col("ret")
    is_bad_quote = F.abs(ret) > MAX_RETURN
    base_features = returns.withColumns(
        {
            "move": F.when(is_bad_quote, 0.0).otherwise(F.asinh(ret / _USUAL_RETURN)),
            "sign": F.when(is_bad_quote, 0.0).otherwise(F.signum(ret)),
            "bad_quote": F.when(is_bad_quote, F.signum(ret)).otherwise(0.0),
        }
    )
    sliced, window = slice_with_overlap(
        base_features, ["id"], "minute_start", DAY, _DRIFT_SPAN, ahead=MINUTE
    )

    def window_sum(col_name: str, start_minute: int, end_minute: int) -> Column:
        frame = window.rangeBetween(
            start_minute * duration_micros(MINUTE), end_minute * duration_micros(MINUTE)
        )
        return F.coalesce(F.sum(col_name).over(frame), F.lit(0.0))

    next_return = window_sum("ret", 1, 1)
    window_cols = {
        "previous_move": window_sum("move", -1, -1),
        "previous_bad_quote": window_sum("bad_quote", -1, -1),
        "drift": window_sum("move", -(_DRIFT_SPAN // MINUTE), -2),
        "went_up": F.when(next_return != 0, next_return > 0),
    }
    return drop_overlap_rows(sliced.withColumns(window_cols))


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `went_up` on the features."""
    labelled = examples.withColumn("label", F.col("went_up").cast("double"))
    return fit_linear(LogisticRegression(regParam=0.001, tol=1e-4), labelled, FEATURES)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `prob_up`, the predicted probability of a price increase."""
    return features.withColumn("prob_up", 1 / (1 + F.exp(-linear_score(model))))


def backtest(returns: DataFrame, workspace: Workspace, model_path: str) -> DataFrame:
    """Train on the earlier minutes, save the model, and score the later ones.

    If the training set is empty, no model is saved and `prob_up` defaults to 0.5.
    """
    examples = workspace.keep(
        build_direction_features(returns).filter(F.col("went_up").isNotNull())
    )
    train_df, test_df = split_by_time(examples, "minute_start")
    if train_df.isEmpty():
        scored = test_df.withColumn("prob_up", F.lit(0.5))
    else:
        model = train(train_df)
        save(model, model_path)
        scored = score(model, test_df)
    return scored.select("id", "minute_start", "went_up", "prob_up")
