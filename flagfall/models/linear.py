"""Linear models on categorical and numeric trip features, trained and saved with MLlib."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.storage import Location
from flagfall.workspace import checkpoint

# Training stops at MLlib's convergence tolerance. Reaching this iteration limit is an error.
MAX_PASSES = 2_000

# L2 regularization shrinks each coefficient as if this many extra trips had shown no effect.
PRIOR_TRIPS = 3

# Numeric features are log-scaled, so trips in the same training bin differ by about 5% at most.
CELL_WIDTH = 0.05


@dataclass(frozen=True)
class LinearModel(ABC):
    """Base class for models of the ``target`` column, with features as named SQL expressions.

    ``numbers`` must be finite; ``categories`` may be null. Each category seen in training gets its
    own coefficient, and unseen categories share an index with a zero coefficient. ``prior`` is the
    fallback prediction when the training set is empty.
    """

    target: str
    categories: Mapping[str, str]
    numbers: Mapping[str, str]
    prior: float

    def fit(self, df: DataFrame, location: Location) -> None:
        """Train the model and save it to ``location``, which must not already exist.

        The input is scanned once and aggregated into weighted bins by category and discretized
        numeric features, so the cost of an MLlib iteration is independent of the trips per bin.
        """
        numeric_bins = [F.floor(F.col(name) / CELL_WIDTH) for name in self.numbers]
        binned_df = checkpoint(
            self._with_inputs(df)
            .groupBy(*self.categories, *numeric_bins)
            .agg(
                F.count("*").alias("weight"),
                F.avg(self._label(F.col(self.target))).alias("label"),
                *(F.avg(name).alias(name) for name in self.numbers),
            )
            .select(*self.categories, *self.numbers, "weight", "label")
        )
        (row_count,) = binned_df.agg(F.sum("weight")).first()
        if not row_count:
            binned_df = self._prior_cell(df.sparkSession)
            row_count = 1
        encoder = self._encoder().fit(binned_df)
        model = self._fit_cells(encoder.transform(binned_df), PRIOR_TRIPS / row_count)
        if model.summary.totalIterations >= MAX_PASSES:
            raise RuntimeError(f"the model of {self.target} has not converged")
        PipelineModel([*encoder.stages, model]).save(location.path)

    def predict(self, df: DataFrame, location: Location) -> DataFrame:
        """Add a ``prediction`` column using the model saved at ``location``."""
        scored = PipelineModel.load(location.path).transform(self._with_inputs(df))
        return scored.select(*df.columns, self._prediction().alias("prediction"))

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        # MLlib does not accept nulls or empty strings as categories.
        features = {
            n: f"nvl('=' || string({sql}), 'null')"
            for n, sql in self.categories.items()
        }
        features.update(self.numbers)
        return df.withColumns({name: F.expr(sql) for name, sql in features.items()})

    def _encoder(self) -> Pipeline:
        category_cols = list(self.categories)
        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in category_cols]
            for suffix in ("slot", "flags")
        )
        indexer = StringIndexer(
            inputCols=category_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        )
        one_hot = OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
        )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *self.numbers], outputCol="features"
        )
        return Pipeline(stages=[indexer, one_hot, assembler])

    def _prior_cell(self, spark: SparkSession) -> DataFrame:
        return spark.range(1).select(
            *(F.lit("null").alias(name) for name in self.categories),
            *(F.lit(0.0).alias(name) for name in self.numbers),
            F.lit(1).alias("weight"),
            self._label(F.lit(self.prior)).alias("label"),
        )

    @abstractmethod
    def _label(self, target: Column) -> Column:
        """Convert the target to a numeric training label."""

    @abstractmethod
    def _fit_cells(self, binned_df: DataFrame, reg_param: float) -> Model:
        """Fit a model on binned data with ``features``, ``weight`` and mean ``label`` columns."""

    @abstractmethod
    def _prediction(self) -> Column:
        """Derive the predicted target from the MLlib model's output columns."""


class LogLinearModel(LinearModel):
    """A multiplicative model of a positive target, fitted by least squares on its logarithm.

    The log transform keeps predictions positive and stops meter faults from dominating the fit.
    """

    def _label(self, target: Column) -> Column:
        return F.log(target)

    def _fit_cells(self, binned_df: DataFrame, reg_param: float) -> Model:
        return LinearRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=MAX_PASSES,
        ).fit(binned_df)

    def _prediction(self) -> Column:
        return F.exp("prediction")


class LogisticModel(LinearModel):
    """A logistic regression model that predicts the probability that a boolean target is true."""

    def _label(self, target: Column) -> Column:
        return target.cast("double")

    def _fit_cells(self, binned_df: DataFrame, reg_param: float) -> Model:
        split_by_class = (
            "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
        )
        return LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=MAX_PASSES,
        ).fit(binned_df.selectExpr("features", split_by_class).filter("weight > 0"))

    def _prediction(self) -> Column:
        return vector_to_array(F.col("probability"))[1]
