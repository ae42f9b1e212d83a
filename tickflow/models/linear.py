"""Fitting and applying linear models on named feature columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)


def fit_linear(
    estimator: Estimator, examples: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a linear estimator to `label`. The returned pipeline stores its feature column names."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(examples)


def save(model: PipelineModel, path: str) -> None:
    """Save a model to a new directory. Reload it for scoring with `PipelineModel.load`."""
    model.save(path)
    logger.info("saved the model to %s", path)


def linear_score(model: PipelineModel) -> Column:
    """Return the linear predictor as a column expression, avoiding per-row vector assembly."""
    assembler, linear_model = model.stages
    terms = zip(
        assembler.getInputCols(),
        linear_model.coefficients.toArray().tolist(),
        strict=True,
    )
    return sum(
        (F.col(name) * weight for name, weight in terms), F.lit(linear_model.intercept)
    )
