"""Quality metrics for the name service's predictions, using the recorded genders as ground truth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import to_wide_decimal
from rollbook.functions.text import lower_case
from rollbook.operators.analyses import scored_predictions
from rollbook.operators.keyed import top_per_group
from rollbook.operators.ordered import order_within_groups
from rollbook.sources.datasets import read_table

_NUM_CALIBRATION_BINS = 10


def filter_valid_probabilities(people: DataFrame) -> DataFrame:
    """Return the scored predictions whose ``probability`` is between 0 and 1, inclusive."""
    scored = scored_predictions(people).withColumnRenamed(
        "predicted_gender_probability", "probability"
    )
    return scored.filter(F.col("probability").between(0.0, 1.0))


def count_hits_by_probability(people: DataFrame) -> DataFrame:
    """Count total (``trials``) and correct (``hits``) predictions for each distinct ``probability``."""
    by_probability = filter_valid_probabilities(people).groupBy("probability")
    return by_probability.agg(
        F.count("*").alias("trials"), F.count_if("correct").alias("hits")
    )


def compute_confusion_counts(people: DataFrame) -> DataFrame:
    """Compute actual, predicted and correct counts, precision and recall per country and gender label."""
    confusion_matrix = (
        scored_predictions(people)
        .groupBy("country", "gender", "predicted_gender")
        .count()
    )
    normalized = confusion_matrix.select(
        "country",
        "count",
        lower_case(F.col("gender")).alias("actual"),
        lower_case(F.col("predicted_gender")).alias("predicted"),
    )
    by_label = normalized.withColumn(
        "gender_label", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )
    is_actual, is_predicted = (
        F.col(column) == F.col("gender_label") for column in ("actual", "predicted")
    )
    conditions = {
        "actual_count": is_actual,
        "predicted_count": is_predicted,
        "correct_count": is_actual & is_predicted,
    }
    counts = by_label.groupBy("country", "gender_label").agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )
    return counts.select(
        "*",
        F.try_divide("correct_count", "predicted_count").alias("label_precision"),
        F.try_divide("correct_count", "actual_count").alias("label_recall"),
    )


def compute_calibration_bins(people: DataFrame) -> DataFrame:
    """Compute mean probability and observed accuracy per country and probability bin of width 0.1."""
    # Compare against bin edges: multiplying by ten would round some values just below an edge into the next bin.
    bin_index = sum(
        (F.col("probability") >= edge / _NUM_CALIBRATION_BINS).cast("int")
        for edge in range(1, _NUM_CALIBRATION_BINS)
    )
    return (
        filter_valid_probabilities(people)
        .groupBy("country", bin_index.alias("band"))
        .agg(
            F.count("*").alias("record_count"),
            F.avg("probability").alias("mean_probability"),
            (F.count_if("correct") / F.count("*")).alias("accuracy"),
        )
    )


def compute_threshold_curve(people: DataFrame) -> DataFrame:
    """Compute the count, coverage and accuracy of predictions at or above each distinct probability."""
    by_probability_desc = order_within_groups(
        count_hits_by_probability(people), [], [F.desc("probability")]
    )
    total_trials = by_probability_desc.rows.agg(F.sum("trials")).scalar()
    curve = by_probability_desc.with_running_totals(
        kept=F.col("trials"), kept_correct=F.col("hits")
    ).rows
    return curve.select(
        F.col("probability").alias("cutoff"),
        "kept",
        "kept_correct",
        (F.col("kept") / total_trials).alias("coverage"),
        (F.col("kept_correct") / F.col("kept")).alias("accuracy"),
    )


def compute_score_auc(people: DataFrame) -> DataFrame:
    """Compute ROC AUC per country: the probability that a correct prediction scores above an incorrect one.

    Ties count as half. A running total of incorrect predictions ordered by score avoids a pairwise join.
    """
    score = F.col("predicted_gender_score")
    correct = F.col("right")
    incorrect = F.col("wrong")
    scored = scored_predictions(people).filter(score.isNotNull() & ~F.isnan(score))
    by_score = scored.groupBy("country", score).agg(
        F.count_if("correct").alias("right"),
        F.count_if(~F.col("correct")).alias("wrong"),
    )
    cumulative = (
        order_within_groups(by_score, ["country"], [score])
        .with_running_totals(wrong_so_far=incorrect)
        .rows
    )
    doubled_u_statistic = F.sum(
        to_wide_decimal(correct) * (F.col("wrong_so_far") * 2 - incorrect)
    ).cast("double")
    pair_count = (to_wide_decimal(F.sum(correct)) * F.sum(incorrect)).cast("double")
    return cumulative.groupBy("country").agg(
        F.sum(correct).alias("correct_count"),
        F.sum(incorrect).alias("incorrect_count"),
        F.try_divide(doubled_u_statistic, pair_count * 2).alias("auc"),
    )


def find_most_mispredicted_names(people: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` first names with the most incorrect predictions per country."""
    with_first_name = scored_predictions(people).filter(F.col("first_name").isNotNull())
    by_name = with_first_name.groupBy("country", "first_name").agg(
        F.count_if(~F.col("correct")).alias("wrong_count"),
        F.count("*").alias("record_count"),
    )
    order_by = [F.desc("wrong_count"), "first_name"]
    top_names = top_per_group(
        by_name.filter(F.col("wrong_count") > 0), ["country"], order_by, top_n
    )
    return top_names.select(
        "country", "place", "first_name", "wrong_count", "record_count"
    )


def prediction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confusion counts, precision and recall per country and gender label."""
    return compute_confusion_counts(read_table(spark, data_dir, "people"))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed accuracy per country."""
    return compute_calibration_bins(read_table(spark, data_dir, "people"))


def confidence_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between coverage and accuracy at each probability threshold."""
    return compute_threshold_curve(read_table(spark, data_dir, "people"))


def score_auc_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the score separates correct from incorrect predictions (ROC AUC) per country."""
    return compute_score_auc(read_table(spark, data_dir, "people"))


def most_mispredicted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten first names with the most incorrect predictions per country."""
    return find_most_mispredicted_names(read_table(spark, data_dir, "people"))
