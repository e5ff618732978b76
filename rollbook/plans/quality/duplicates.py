"""Deduplication and entity resolution for the people table, which has no natural key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import is_non_empty
from rollbook.operators.components import connected_components
from rollbook.operators.edit_distance import find_similar_pairs
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import top_per_group
from rollbook.schemas import PREDICTED_COLUMNS, STORED_COLUMNS
from rollbook.sources.datasets import read_table
from rollbook.sources.scratch import stage

MAX_ROWS_PER_CONTACT = 50


def deduplicate_people(people: DataFrame) -> DataFrame:
    """Deduplicate on the stored columns, keeping each group's minimum ``row_id`` and row count."""
    groups = people.groupBy(*STORED_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("copies")
    )
    return groups.select("first_row_id", "copies", *STORED_COLUMNS)


def build_contact_edges(
    people: DataFrame, max_rows_per_contact: int = MAX_ROWS_PER_CONTACT
) -> DataFrame:
    """Build ``left``-``right`` edges from the first row with an email or cell number to the other rows sharing it.

    A value in more than ``max_rows_per_contact`` rows is treated as a placeholder and produces no edges.
    One row over the limit is enough to detect this, so its remaining rows do not need to be shuffled.
    """
    keys = ("kind", "value")
    contacts = people.select(
        "row_id", F.posexplode(F.array("email", "cell")).alias(*keys)
    )
    capped = top_per_group(
        contacts.filter(is_non_empty(F.col("value"))),
        keys,
        ["row_id"],
        max_rows_per_contact + 1,
    )
    contact_window = Window.partitionBy(*keys)
    edges = capped.select(
        F.min("row_id").over(contact_window).alias("left"),
        F.col("row_id").alias("right"),
        (F.count("*").over(contact_window) > max_rows_per_contact).alias(
            "is_placeholder"
        ),
    )
    return edges.filter(
        ~F.col("is_placeholder") & (F.col("left") != F.col("right"))
    ).select("left", "right")


def linked_rows(
    people: DataFrame, max_rows_per_contact: int = MAX_ROWS_PER_CONTACT
) -> DataFrame:
    """Return the ``cluster_id`` and ``cluster_size`` of each row linked to another, directly or transitively."""
    components = connected_components(
        stage(build_contact_edges(people, max_rows_per_contact), "links")
    )
    clusters = components.groupBy("root").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        lookup_join(components, clusters, ["root"])
        .drop("root")
        .withColumnRenamed("node", "row_id")
    )


def cluster_identities(
    people: DataFrame, max_rows_per_contact: int = MAX_ROWS_PER_CONTACT
) -> DataFrame:
    """Cluster rows by shared emails and cell numbers, using each cluster's minimum ``row_id`` as its ID."""
    return people.join(
        linked_rows(people, max_rows_per_contact), "row_id", "left"
    ).select(
        "row_id",
        F.coalesce("cluster_id", "row_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def merge_clusters(people: DataFrame) -> DataFrame:
    """Merge each identity cluster into one row, taking each column's latest non-null, non-empty value by ``row_id``.

    The three prediction columns must stay consistent, so they all come from the latest row with a predicted gender.
    """
    filter_cols = {
        name: "predicted_gender" if name in PREDICTED_COLUMNS else name
        for name in STORED_COLUMNS
    }
    has_value = {
        name: f"string({column}) <> ''" for name, column in filter_cols.items()
    }
    links = stage(linked_rows(people).drop("cluster_size"), "linked-rows")

    latest = (
        F.expr(f"max_by({name}, row_id) FILTER (WHERE {has_value[name]}) AS {name}")
        for name in STORED_COLUMNS
    )
    merged = (
        people.join(links, "row_id")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("merged_rows"), *latest)
    )
    # Most rows are unlinked and can skip the aggregation.
    singleton_exprs = (
        f"if({has_value[name]}, {name}, NULL)" for name in STORED_COLUMNS
    )
    return merged.union(
        people.join(links, "row_id", "left_anti").selectExpr(
            "row_id", "1", *singleton_exprs
        )
    )


def find_spelling_variants(people: DataFrame) -> DataFrame:
    """Find row pairs with the same birth date and country whose full names are within an edit distance of two."""
    blocking_keys = ("birth_date", "country")
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    candidates = people.select(
        F.col("row_id").alias("id"), *blocking_keys, full_name.alias("text")
    ).dropna()
    return find_similar_pairs(candidates, blocking_keys).toDF(
        "left_row_id", "right_row_id", "edits"
    )


def distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the people table and count the occurrences of each record."""
    return deduplicate_people(read_table(spark, data_dir, "people"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a person key to each row of the people table."""
    return cluster_identities(read_table(spark, data_dir, "people"))


def merged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person, filling missing values in the latest row from older rows."""
    return merge_clusters(read_table(spark, data_dir, "people"))


def similar_people_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates in the people table by fuzzy name matching."""
    return find_spelling_variants(read_table(spark, data_dir, "people"))
