"""Name-based gender, nationality and age models, trained on the stored table without external service calls."""

import logging
from abc import ABC, abstractmethod
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import lower_case
from rollbook.operators.joins import lookup_join
from rollbook.plans.models.estimators import FirstNameMeanEstimator, NameLabelEstimator
from rollbook.schemas import NAME_PAIR
from rollbook.sources.datasets import read_table
from rollbook.sources.records import feed_records, has_both_names, name_pairs
from rollbook.sources.scratch import scratch_path, stage
from rollbook.sources.tables import Table

logger = logging.getLogger(__name__)

MAX_AGE = 120


class Evaluation(NamedTuple):
    """A model's evaluation metric on the test set. ``value`` is None if the test set is empty."""

    test_records: int
    value: float | None


class NameModel(ABC):
    """Base class for a model of one person attribute, persisted together with its evaluation results."""

    attribute: ClassVar[str]
    measure: ClassVar[str]
    estimator: ClassVar[FirstNameMeanEstimator | NameLabelEstimator]

    def __init__(self, spark: SparkSession, location: str):
        self._table = Table(spark, location)
        self._evaluations = Table(spark, f"{location}/evaluations")

    @abstractmethod
    def target(self) -> Column:
        """Return the training target, or null where the attribute is missing or invalid."""

    @abstractmethod
    def outputs(self) -> dict[str, Column]:
        """Return the prediction columns, derived from the estimator's output."""

    @abstractmethod
    def merit(self) -> Column:
        """Return the per-row metric that is averaged to compute the model's ``measure``."""

    def train(self, people: DataFrame) -> None:
        """Fit and save the model, overwriting the previous one."""
        examples = people.select(*NAME_PAIR, self.target().alias("target")).dropna()
        self._table.replace(self.estimator.fit(examples))

    def score(self, records: DataFrame) -> DataFrame:
        """Add the saved model's predictions to the records that have both names. Each name is scored once."""
        named_records = records.filter(has_both_names())
        input_columns = self.estimator.inputs
        estimates = self.estimator.predict(
            self._table.read(), named_records.select(*input_columns).distinct()
        )
        output_columns = (column.alias(name) for name, column in self.outputs().items())
        return lookup_join(named_records, estimates, input_columns).select(
            *records.columns, *output_columns
        )

    def evaluate(self, scored: DataFrame, people: DataFrame) -> Evaluation:
        """Evaluate the model on the scored records whose name pair is not in the training set ``people``.

        The result is also appended to :meth:`evaluations`.
        """
        holdout = lookup_join(
            scored.filter(self.target().isNotNull()),
            name_pairs(people),
            NAME_PAIR,
            "left_anti",
        )
        metrics = stage(
            holdout.agg(
                F.count("*").alias("test_records"), F.avg(self.merit()).alias("value")
            ),
            "measure",
        )
        version = F.lit(self._table.snapshot().version).alias("model_version")
        self._evaluations.append(
            metrics.select(version, F.lit(self.measure).alias("measure"), "*")
        )
        return Evaluation(*metrics.first())

    def evaluations(self) -> DataFrame:
        """Return the evaluation history: ``model_version``, ``measure``, ``test_records`` and ``value``."""
        return self._evaluations.read()


class GenderModel(NameModel):
    """Predicts the probability that a name is female. Defaults to 0.5 if there is no training data."""

    attribute = "gender"
    measure = "accuracy"
    estimator = FirstNameMeanEstimator()

    def target(self) -> Column:
        gender = lower_case(F.col("gender"))
        return F.when(gender == "female", 1.0).when(gender == "male", 0.0)

    def outputs(self) -> dict[str, Column]:
        p_female = F.least(F.coalesce("estimate", F.lit(0.5)), F.lit(1.0))
        return {
            "p_female": p_female,
            "predicted_gender": F.when(p_female >= 0.5, "female").otherwise("male"),
        }

    def merit(self) -> Column:
        return (F.col("predicted_gender") == lower_case(F.col("gender"))).cast("int")


class NationalityModel(NameModel):
    """Predicts the most likely nationality for a name, and its probability."""

    attribute = "nationality"
    measure = "accuracy"
    estimator = NameLabelEstimator(prior_weight=4.0)

    def target(self) -> Column:
        return F.col("nationality")

    def outputs(self) -> dict[str, Column]:
        return {
            "predicted_nationality": F.col("estimate"),
            "confidence": F.col("probability"),
        }

    def merit(self) -> Column:
        return (
            F.col("predicted_nationality").eqNullSafe(F.col("nationality")).cast("int")
        )


class AgeModel(NameModel):
    """Predicts the expected age for a name. Out-of-range ages are excluded from training."""

    attribute = "age"
    measure = "mean absolute error"
    estimator = FirstNameMeanEstimator()

    def target(self) -> Column:
        return F.when(F.col("age").between(0, MAX_AGE), F.col("age"))

    def outputs(self) -> dict[str, Column]:
        return {
            "predicted_age": F.when(F.col("estimate") > MAX_AGE, MAX_AGE).otherwise(
                F.col("estimate")
            )
        }

    def merit(self) -> Column:
        return F.abs(F.col("predicted_age") - F.col("age"))


def _train_and_score(
    spark: SparkSession, data_dir: str, model_cls: type[NameModel]
) -> DataFrame:
    model = model_cls(spark, scratch_path(spark, f"{model_cls.attribute}-model"))
    people = read_table(spark, data_dir, "people")
    model.train(people)
    records = feed_records(
        read_table(spark, data_dir, "raw_records"), *NAME_PAIR, model.attribute
    )
    scored = stage(model.score(records), "scored")
    test_records, value = model.evaluate(scored, people)
    logger.info(
        "The %s model's %s on %d test records is %s",
        model.attribute,
        model.measure,
        test_records,
        value,
    )
    return scored.select("record_id", *model.outputs())


def name_gender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the gender model on the stored table, score the feed, and record its accuracy."""
    return _train_and_score(spark, data_dir, GenderModel)


def name_nationality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the nationality model on the stored table, score the feed, and record its accuracy."""
    return _train_and_score(spark, data_dir, NationalityModel)


def name_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the age model on the stored table, score the feed, and record its mean absolute error."""
    return _train_and_score(spark, data_dir, AgeModel)
