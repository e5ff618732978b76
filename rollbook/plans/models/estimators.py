"""Estimators that predict numeric and categorical targets from names.

Both models are count tables, fitted with aggregations and applied with joins. They grow with the number
of distinct names and never need to fit on a single machine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.schemas import NAME_PAIR
from rollbook.sources.scratch import stage

_FEATURE_COLUMNS = ("kind", "clue")

# Feature kinds 0 to 3 are first name suffixes of that length. Kind 4 is the whole first name.
_WHOLE_NAME_KIND = 4
_PRIOR_WEIGHTS = [2.0**power for power in range(-2, 7)]


class FirstNameMeanEstimator:
    """Estimates a numeric target by hierarchical smoothing: global mean, suffixes, then the whole first name.

    Each level's mean is shrunk towards the previous level's estimate, with ``prior_weight`` as the
    pseudo-count. An unseen name backs off to its suffix, and an unseen suffix to the global mean. The right
    amount of shrinkage for rare names depends on the target, so the weight is tuned during fitting.
    """

    inputs = ("first_name",)

    def fit(self, examples: DataFrame) -> DataFrame:
        """Fit the model on name pairs and a numeric ``target``.

        Each full name counts once towards its first name, and each first name once towards its suffixes, so
        duplicate people and very common names do not dominate.
        """
        full_name_means = examples.groupBy(*NAME_PAIR).agg(
            F.avg("target").alias("target")
        )
        moments = (
            F.count("*").alias("bearers"),
            F.avg("target").alias("mean"),
            F.var_pop("target").alias("variance"),
        )
        name_stats = stage(
            full_name_means.groupBy("first_name").agg(*moments), "first-names"
        )

        sample_weight = F.when(
            F.col("kind") == _WHOLE_NAME_KIND, F.col("bearers")
        ).otherwise(1)
        by_feature = _with_name_features(name_stats).groupBy(*_FEATURE_COLUMNS)
        model = by_feature.agg(
            F.sum(sample_weight).alias("votes"),
            F.sum(sample_weight * F.col("mean")).alias("total"),
        )
        return model.withColumn(
            "prior_weight", F.lit(_tune_prior_weight(name_stats, model))
        )

    def predict(self, model: DataFrame, names: DataFrame) -> DataFrame:
        """Add an ``estimate`` column to distinct first names. It is null if the model is empty."""
        by_name = lookup_join(
            _with_name_features(names), model, _FEATURE_COLUMNS
        ).groupBy("first_name")
        feature_stats = by_name.agg(
            F.max("prior_weight").alias("prior_weight"), *_evidence_by_kind()
        )
        return feature_stats.select(
            "first_name", _smoothed_estimate(_WHOLE_NAME_KIND).alias("estimate")
        )


def _with_name_features(names: DataFrame) -> DataFrame:
    suffixes = (
        F.right("first_name", F.lit(length)) for length in range(_WHOLE_NAME_KIND)
    )
    return names.select(
        "*", F.posexplode(F.array(*suffixes, "first_name")).alias(*_FEATURE_COLUMNS)
    )


def _evidence_by_kind() -> list[Column]:
    return [
        F.expr(
            f"coalesce(max({measure}) FILTER (WHERE kind = {kind}), 0) AS {measure}_{kind}"
        )
        for kind in range(_WHOLE_NAME_KIND + 1)
        for measure in ("votes", "total")
    ]


def _smoothed_estimate(last_kind: int) -> Column:
    weight = F.col("prior_weight")
    estimate = F.try_divide("total_0", "votes_0")
    for kind in range(1, last_kind + 1):
        estimate = (F.col(f"total_{kind}") + estimate * weight) / (
            F.col(f"votes_{kind}") + weight
        )
    return estimate


def _tune_prior_weight(name_stats: DataFrame, model: DataFrame) -> float:
    """Return the prior weight that minimizes the leave-one-out squared error."""
    count = F.col("bearers")
    mean = F.col("mean")
    weight = F.col("prior_weight")
    leave_one_out = lookup_join(
        _with_name_features(name_stats),
        model.filter(F.col("kind") < _WHOLE_NAME_KIND),
        _FEATURE_COLUMNS,
        "inner",
    ).withColumns({"votes": F.col("votes") - 1, "total": F.col("total") - mean})
    feature_stats = leave_one_out.groupBy(*name_stats.columns).agg(*_evidence_by_kind())
    trials = feature_stats.withColumn("prior_weight", F.explode(F.lit(_PRIOR_WEIGHTS)))

    # A name's total squared error decomposes into within-name variance and bias from shrinking towards its suffixes.
    variance = (count + weight) ** 2 * F.col("variance")
    bias_sq = (weight * (mean - _smoothed_estimate(_WHOLE_NAME_KIND - 1))) ** 2
    errors = trials.groupBy(weight).agg(
        F.sum(count * (variance + bias_sq) / (count - 1 + weight) ** 2).alias("error")
    )
    best = errors.orderBy("error", weight).first()
    return best.prior_weight if best else 1.0


@dataclass(frozen=True)
class NameLabelEstimator:
    """Estimates label probabilities by hierarchical smoothing: class priors, first name, then last name.

    Each name's label distribution is shrunk towards the previous level's estimate, with ``prior_weight`` as
    the pseudo-count. A frequent last name dominates, while the first name contributes when the last name is rare.
    """

    prior_weight: float
    inputs = NAME_PAIR

    def fit(self, examples: DataFrame) -> DataFrame:
        """Fit the model on name pairs and a string ``target``. Only observed combinations are stored."""
        label_counts = examples.groupBy("target").count()
        priors = label_counts.select(
            "target",
            (F.col("count") / label_counts.agg(F.sum("count")).scalar()).alias("share"),
        )
        features = examples.select(
            "target", F.posexplode(F.array(*NAME_PAIR)).alias(*_FEATURE_COLUMNS)
        )
        feature_counts = lookup_join(
            features.groupBy(*_FEATURE_COLUMNS, "target").count(), priors, ["target"]
        )

        # The row with null features holds the majority class, the only label that can be predicted without a match.
        majority_class = priors.orderBy(F.desc("share"), "target").limit(1)
        return feature_counts.unionByName(majority_class, allowMissingColumns=True)

    def predict(self, model: DataFrame, names: DataFrame) -> DataFrame:
        """Add the most likely label as ``estimate``, and its ``probability``, to distinct name pairs."""
        features = names.select(
            *NAME_PAIR, F.posexplode(F.array(*NAME_PAIR)).alias(*_FEATURE_COLUMNS)
        )
        majority_class = (
            model.filter(F.col("kind").isNull())
            .select(F.struct("target", "share"))
            .scalar()
        )
        fallbacks = names.select(*NAME_PAIR, majority_class.alias("label")).select(
            *NAME_PAIR, "label.*"
        )
        feature_counts = lookup_join(
            features, model, _FEATURE_COLUMNS, "inner"
        ).unionByName(fallbacks, allowMissingColumns=True)

        count_columns = [f"{name}_votes" for name in NAME_PAIR]
        candidates = (
            feature_counts.repartition(*NAME_PAIR)
            .groupBy(*NAME_PAIR, "target", "share")
            .agg(
                *(
                    F.expr(f"sum(if(kind = {kind}, count, 0)) AS {name}")
                    for kind, name in enumerate(count_columns)
                )
            )
        )
        probability = F.col("share")
        for name in count_columns:
            total_count = F.sum(name).over(Window.partitionBy(*NAME_PAIR))
            probability = (F.col(name) + probability * self.prior_weight) / (
                total_count + self.prior_weight
            )
        return (
            candidates.withColumn("probability", probability)
            .groupBy(*NAME_PAIR)
            .agg(
                F.min_by("target", F.struct(-F.col("probability"), "target")).alias(
                    "estimate"
                ),
                F.max("probability").alias("probability"),
            )
        )
