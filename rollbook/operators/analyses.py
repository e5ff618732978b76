"""The five standard analyses, applicable to any table. Column names default to those of the stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import format_month
from rollbook.functions.numbers import percent, rounded_ratio, to_wide_decimal
from rollbook.functions.text import equals_ignore_case
from rollbook.operators.histograms import with_positions
from rollbook.operators.keyed import top_per_group
from rollbook.sources.scratch import stage


def group_averages(
    df: DataFrame, group: str = "country", value: str = "age"
) -> DataFrame:
    """Return the per-group mean of an integer column as ``avg_<value>``, rounded to two decimals."""
    average = rounded_ratio(F.sum(to_wide_decimal(F.col(value))), F.count(value))
    return df.groupBy(group).agg(average.alias(f"avg_{value}"))


def with_group_average(
    df: DataFrame, group: str = "country", value: str = "age"
) -> DataFrame:
    """Add the rounded group mean to each row. Rows with a null group key are dropped.

    A window would send a whole group to one task. The means are staged instead, which lets Spark
    broadcast them when the table is small enough.
    """
    return df.join(stage(group_averages(df, group, value), "averages"), group)


def above_group_average(
    df: DataFrame, group: str = "country", value: str = "age", keep: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose value exceeds the rounded group mean, ordered by ascending ``difference``."""
    average = F.col(f"avg_{value}")
    above_average = with_group_average(df, group, value).filter(F.col(value) > average)
    result = above_average.select(
        *keep, group, value, average, F.abs(F.col(value) - average).alias("difference")
    )
    # Many rows share a difference. Salting the sort key with a hash spreads them across tasks.
    return result.orderBy("difference", F.hash(*keep, group))


def distinct_counts(
    df: DataFrame, group: str = "state", value: str = "first_name"
) -> DataFrame:
    """Return the exact count of distinct non-null values per group as ``distinct_values``."""
    return df.groupBy(group).agg(F.count_distinct(value).alias("distinct_values"))


def distinct_count_histogram(
    df: DataFrame, group: str = "state", value: str = "first_name"
) -> DataFrame:
    """Return the number of ``groups`` per distinct count, ordered by ascending ``distinct_values``.

    The null group's distinct count appears in the output, but that group is not counted in ``groups``.
    """
    by_count = distinct_counts(df, group, value).groupBy("distinct_values")
    return by_count.agg(F.count(group).alias("groups")).orderBy("distinct_values")


def accuracy_columns(total: Column, correct: Column) -> list[Column]:
    """Build the four metric columns of an accuracy report from the total and correct counts."""
    return [
        total.alias("total_records"),
        correct.alias("correct_predictions"),
        (total - correct).alias("incorrect_predictions"),
        percent(correct, total).alias("prediction_accuracy_percent"),
    ]


def scored_predictions(
    df: DataFrame, actual: str = "gender", predicted: str = "predicted_gender"
) -> DataFrame:
    """Return rows where both labels are non-null, with a ``correct`` flag for case-insensitive matches."""
    labelled = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    return labelled.withColumn(
        "correct", equals_ignore_case(F.col(actual), F.col(predicted))
    )


def prediction_accuracy(
    df: DataFrame,
    group: str = "country",
    actual: str = "gender",
    predicted: str = "predicted_gender",
) -> DataFrame:
    """Count correct and incorrect predictions per group, ordered by descending accuracy."""
    metrics = accuracy_columns(F.count("*"), F.count_if("correct"))
    report = scored_predictions(df, actual, predicted).groupBy(group).agg(*metrics)
    return report.orderBy(F.desc("prediction_accuracy_percent"))


def top_month_from_counts(counts: DataFrame, group: str) -> DataFrame:
    """Return the row with the highest ``num`` in each group, with ``month`` formatted as two digits.

    Ties go to the earliest month, with a null month ranked last.
    """
    top_months = top_per_group(
        counts, [group], [F.desc("num"), F.asc_nulls_last("month")], 1
    )
    return top_months.select(group, format_month(F.col("month")).alias("month"), "num")


def most_common_month(
    df: DataFrame, group: str = "country", date: str = "birth_date"
) -> DataFrame:
    """Return each group's most frequent ``month``, ordered by ascending ``num``. Null dates count as a separate month."""
    counts = df.groupBy(group, F.month(date).alias("month")).agg(
        F.count("*").alias("num")
    )
    return top_month_from_counts(counts, group).orderBy("num")


def top_distinct_values(df: DataFrame, group: str, value: str, n: int) -> DataFrame:
    """Return each group's top ``n`` distinct values, nulls last, with rank (``place``) and row count (``holders``)."""
    counts = df.groupBy(group, value).agg(F.count("*").alias("holders"))
    return top_per_group(counts, [group], [F.desc_nulls_last(value)], n)


def value_at_rank(
    df: DataFrame, group: str = "nationality", value: str = "age", rank: int = 2
) -> DataFrame:
    """Return the value at ``rank`` in each group, where rank 1 is the highest, ordered by descending value.

    As with SQL ``RANK``, tied rows share a rank and leave a gap, so a group tied at the top has no rank 2.
    """
    descending = F.desc_nulls_last(value)
    ranked = with_positions(
        top_distinct_values(df, group, value, rank),
        [group],
        descending,
        F.col("holders"),
    )
    return (
        ranked.filter(F.col("first_position") == rank)
        .select(group, value)
        .orderBy(descending)
    )
