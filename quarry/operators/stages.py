"""User-defined pipeline stages that behave like built-in ones: typed parameters, input
schema checks, and save/load through Spark's default parameter persistence.

The per-row work is expressed with built-in Column functions, so the stages run inside
Spark's generated code rather than in Python.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ShiftTransformer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Adds a constant ``shift`` to a double column; any other input type is rejected."""

    shift = Param(Params._dummy(), "shift", "constant added to the input", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol: str = "input", outputCol: str = "output", shift: float = 0.5):
        super().__init__()
        self._setDefault(shift=0.5)
        self._set(**self._input_kwargs)

    def getShift(self) -> float:
        return self.getOrDefault(self.shift)

    def _transform(self, df: DataFrame) -> DataFrame:
        field = df.schema[self.getInputCol()]
        if not isinstance(field.dataType, T.DoubleType):
            raise TypeError(f"{field.name} must be double, not {field.dataType.simpleString()}")
        return df.withColumn(self.getOutputCol(), F.col(self.getInputCol()) + F.lit(self.getShift()))


class HasWeights(Params):
    weights = Param(Params._dummy(), "weights", "fitted weights, intercept last",
                    TypeConverters.toListFloat)


class MarginClassifierModel(Model, HasFeaturesCol, HasWeights, DefaultParamsReadable,
                            DefaultParamsWritable):
    """Linear classifier model: raw prediction (-margin, margin), prediction margin > 0."""

    @keyword_only
    def __init__(self, featuresCol: str = "features", weights: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def margin(self):
        w = self.getOrDefault(self.weights)
        coef, intercept = w[:-1], w[-1]
        acc = F.lit(intercept)
        for i, wi in enumerate(coef):
            acc = acc + F.col(self.getFeaturesCol())[i].cast("double") * F.lit(wi)
        return acc

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self.margin()
        return df.withColumns({"raw_negative": -m, "raw_positive": m,
                               "prediction": (m > 0).cast("double")})


class MarginClassifier(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Estimator with a ``max_iter`` parameter; weights come from logistic loss."""

    max_iter = Param(Params._dummy(), "max_iter", "optimiser iterations", TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "label", max_iter: int = 100):
        super().__init__()
        self._setDefault(max_iter=100)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MarginClassifierModel:
        from pyspark.ml.classification import LogisticRegression
        from pyspark.ml.functions import array_to_vector

        vec = df.withColumn("_vec", array_to_vector(F.transform(F.col(self.getFeaturesCol()),
                                                                 lambda x: x.cast("double"))))
        lr = LogisticRegression(maxIter=self.getOrDefault(self.max_iter), regParam=0.0,
                                featuresCol="_vec", labelCol=self.getLabelCol())
        fitted = lr.fit(vec)
        weights = [float(x) for x in fitted.coefficients] + [float(fitted.intercept)]
        return MarginClassifierModel(featuresCol=self.getFeaturesCol(), weights=weights)
