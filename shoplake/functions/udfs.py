"""Arrow-batched Python scoring for models that are plain coefficients.

Prefer ``operators.models.linear_prediction`` (a built-in expression) in
DataFrame code. This iterator UDF is for callers that need a Python model
object per task: the coefficients are read from the broadcast once per task
and applied to whole Arrow batches with one matrix product each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def predict_udf(spark: SparkSession, intercept: float, weights: list[float]):
    """An iterator pandas UDF computing x.w + c over a struct of feature columns."""
    coef = spark.sparkContext.broadcast((float(intercept), [float(w) for w in weights]))

    @pandas_udf("double")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        c, w = coef.value
        w = np.asarray(w)
        for features in batches:
            yield pd.Series(features.to_numpy(dtype=float) @ w + c)

    return predict


def features_struct(columns: list[str]) -> Column:
    """The struct argument ``predict_udf`` expects, fields in weight order."""
    return F.struct(*[F.col(c).cast("double").alias(c) for c in columns])
