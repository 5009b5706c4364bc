"""Generalised linear models over SQL expressions, saved as self-contained MLlib pipelines."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from seismolake.storage import materialize

# All categorical features share this many hash buckets, regardless of their cardinality.
_HASH_BUCKETS = 512

logger = logging.getLogger(__name__)


def clamp(value: str, low: float, high: float) -> str:
    """Return SQL that clamps a value to a range, so that outliers cannot dominate a fit."""
    return f"nvl2({value}, least(greatest({value}, {low}), {high}), NULL)"


def is_missing(value: str) -> str:
    """Return SQL for a missing-value indicator, which gives nulls their own coefficient."""
    return f"nvl2({value}, 0, 1)"


@dataclass(frozen=True)
class LinearModel:
    """A GLM specification: its ``family`` (``gaussian`` or ``binomial``) and its features as SQL.

    Null numeric features are imputed as 0, and null is treated as a category of its own. Fitting
    is deterministic, and each iteration is a single aggregation of a small matrix.
    """

    family: str
    numbers: Sequence[str]
    categories: Sequence[str] = ()
    ridge: float = 1e-4

    def fit(self, examples: DataFrame) -> PipelineModel:
        """Fit the model on the rows with a non-null ``label``."""
        examples = materialize(examples.filter("label IS NOT NULL"))
        if examples.isEmpty():
            logger.warning(
                "no examples to learn from; the model will predict a neutral constant"
            )
            neutral_label = 0.5 if self.family == "binomial" else 0.0
            prior = examples.sparkSession.sql(f"SELECT {neutral_label}D AS label")
            examples = examples.unionByName(prior, allowMissingColumns=True)
        return Pipeline(stages=self._stages()).fit(examples)

    def _stages(self) -> list:
        numeric = {
            f"_x{n}": f"double(nvl({sql}, 0))" for n, sql in enumerate(self.numbers)
        }
        # Hash each category twice, so that values colliding in one bucket remain distinguishable.
        categorical = {
            f"_c{n}": f"string(hash({n}, {sql}))"
            for n, sql in enumerate([*self.categories] * 2)
        }
        projection = ", ".join(
            f"{sql} AS {name}" for name, sql in (numeric | categorical).items()
        )
        stages = [SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")]
        feature_cols = list(numeric)
        if categorical:
            hasher = FeatureHasher(
                numFeatures=_HASH_BUCKETS,
                inputCols=list(categorical),
                outputCol="_flags",
            )
            stages.append(hasher)
            feature_cols.append("_flags")
        return [
            *stages,
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            GeneralizedLinearRegression(family=self.family, regParam=self.ridge),
        ]


def with_prediction(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a fitted model's ``prediction``.

    The value is rounded to single precision. Its last digits would otherwise vary between fits,
    depending on task completion order.
    """
    return model.transform(df).selectExpr(
        *df.columns, "double(float(prediction)) prediction"
    )
