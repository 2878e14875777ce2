"""Model helpers shared by the jobs: fitting linear models, coefficient
tables, scoring with carried columns, and saving and reloading pipelines."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession


def linear_ols(df: DataFrame, features: str = "features", label: str = "label"):
    """Unregularized least squares with an intercept (normal equations)."""
    return LinearRegression(featuresCol=features, labelCol=label, regParam=0.0, solver="normal").fit(df)


def linear_elastic_net(
    df: DataFrame, features: str = "features", label: str = "label", reg: float = 0.3, l1: float = 0.8,
    iters: int = 10,
):
    """Elastic net (penalty ``reg``, L1 share ``l1``) with an intercept."""
    return LinearRegression(
        featuresCol=features, labelCol=label, maxIter=iters, regParam=reg, elasticNetParam=l1
    ).fit(df)


def regression_summary(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """Coefficient table (term, coefficient, std_err, t_value, p_value) of a
    least-squares model fitted with the normal-equation solver."""
    s = model.summary
    coefs = list(model.coefficients.toArray())
    rows = [
        (name, float(c), float(s.coefficientStandardErrors[i]), float(s.tValues[i]), float(s.pValues[i]))
        for i, (name, c) in enumerate(zip(names, coefs))
    ]
    last = len(coefs)
    rows.append(("intercept", float(model.intercept), float(s.coefficientStandardErrors[last]),
                 float(s.tValues[last]), float(s.pValues[last])))
    return spark.createDataFrame(rows, "term string, coefficient double, std_err double, t_value double, p_value double")


def attach_predictions(model, df: DataFrame, keep: list[str], prediction: str = "prediction") -> DataFrame:
    """Score ``df`` and keep ``keep`` beside each prediction; carrying the
    columns through the transform removes any need to pair rows afterwards."""
    return model.transform(df).select(*keep, prediction)


def save_pipeline(pipeline: Pipeline, model: PipelineModel, path: str) -> PipelineModel:
    """Save the unfitted and fitted pipeline (overwriting) and reload the fitted one."""
    pipeline.write().overwrite().save(f"{path}/unfitted")
    model.write().overwrite().save(f"{path}/fitted")
    return PipelineModel.load(f"{path}/fitted")
