"""Marketing reports for audience segmentation, geographic targeting and campaign timing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.coordinates import MAX_LATITUDE, MAX_LONGITUDE, floor_coordinate
from rollbook.functions.dates import format_month
from rollbook.functions.numbers import to_wide_decimal
from rollbook.functions.text import folder_name, lower_case
from rollbook.operators.hot_keys import has_hot_key
from rollbook.operators.keyed import latest_per_key
from rollbook.sources.datasets import read_table
from rollbook.sources.delivery import Delivery
from rollbook.sources.scratch import scratch_path

CAMPAIGN_START = date(2025, 2, 15)
CAMPAIGN_DAYS = 30


def compute_birth_month_shares(people: DataFrame) -> DataFrame:
    """Return twelve rows per country with each month's share of births and its lift over the global share."""
    months = range(1, 13)
    monthly_counts = F.array(*(F.count_if(F.col("month") == month) for month in months))
    births = people.filter(F.col("birth_date").isNotNull()).select(
        "country", F.month("birth_date").alias("month")
    )
    by_country = births.groupBy("country").agg(
        monthly_counts.alias("by_month"), F.count("*").alias("all_births")
    )
    exploded = by_country.select(
        "country", "all_births", F.posexplode("by_month").alias("month_index", "births")
    )
    global_shares = exploded.groupBy("month_index").agg(
        (F.sum("births") / F.sum("all_births")).alias("overall")
    )

    share = F.col("births") / F.col("all_births")
    return exploded.join(F.broadcast(global_shares), "month_index").select(
        "country",
        format_month(F.col("month_index") + 1).alias("birth_month"),
        "births",
        share.alias("birth_share"),
        F.try_divide(share, F.col("overall")).alias("lift"),
    )


def find_upcoming_birthdays(
    people: DataFrame, start_date: date, days: int = CAMPAIGN_DAYS
) -> DataFrame:
    """Find email recipients with a birthday in the period of ``days`` days beginning on ``start_date``.

    Uses the latest row per email among those with a birth date before the start year. In non-leap years,
    29 February birthdays fall on the 28th.
    """
    eligible = people.filter(
        F.col("email").contains("@")
        & (F.col("birth_date") < date(start_date.year, 1, 1))
    )
    age_this_year = start_date.year - F.year("birth_date")
    birthday_passed = F.add_months("birth_date", age_this_year * 12) < start_date
    with_birthday = eligible.withColumn(
        "turning_age", age_this_year + birthday_passed.cast("int")
    ).withColumn("birthday", F.add_months("birth_date", F.col("turning_age") * 12))
    # Rows outside the campaign only serve to supersede older rows, so null their details to reduce shuffle size.
    details = F.struct("first_name", "last_name", "country", "birthday", "turning_age")
    in_campaign = F.datediff("birthday", F.lit(start_date)) < days
    candidates = with_birthday.select(
        "email", "row_id", F.when(in_campaign, details).alias("details")
    )
    latest = latest_per_key(candidates, ["email"], ["row_id"])
    return latest.filter(F.col("details").isNotNull()).select(
        "email", "row_id", "details.*"
    )


def export_by_country(df: DataFrame, name: str, output_path: str) -> Delivery:
    """Publish ``df`` partitioned by country, replacing the previous export."""
    with_partition_col = df.withColumn("country_folder", folder_name(F.col("country")))
    # Rebalancing writes one file per small country while still splitting large countries across tasks.
    rebalanced = with_partition_col.hint("rebalance", "country_folder")
    return Delivery(df.sparkSession, output_path).publish(
        {name: rebalanced}, ["country_folder"]
    )


def compute_segment_sizes(people: DataFrame) -> DataFrame:
    """Count people and distinct emails by country, gender and age decade, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask of rolled-up dimensions: 4 for country, 2 for gender and 1 for decade.
    """
    segmented = people.select(
        "country",
        lower_case(F.col("gender")).alias("gender"),
        (F.col("age") - F.pmod("age", F.lit(10))).alias("age_decade"),
        F.nullif("email", F.lit("")).alias("email"),
    )
    dimensions = ("country", "gender", "age_decade")
    # An email with even a quarter of a partition's rows would turn its sort task into a straggler.
    is_hot_key = has_hot_key(segmented, ["email"], share=0.25)

    # The cube expands every row eightfold. Nearly all emails belong to a single segment, so their counts
    # are additive and only the remaining emails need a distinct count in the cube.
    email_window = Window.partitionBy("email").orderBy(*dimensions)
    in_first_segment = F.rank().over(email_window) == 1
    in_last_segment = F.cume_dist().over(email_window) == 1
    regular_rows = segmented.filter(~is_hot_key).withColumns(
        {
            "alone": in_first_segment & in_last_segment,
            "first_row": F.row_number().over(email_window) == 1,
        }
    )

    # Hot keys skip the window and always use the distinct count. Each task pre-aggregates them to a row per segment.
    hot_key_rows = segmented.filter(is_hot_key).withColumn("alone", F.lit(False))
    combined = regular_rows.unionByName(hot_key_rows, allowMissingColumns=True)
    single_segment_email = F.when(F.col("alone") & F.col("first_row"), F.col("email"))
    partial_counts = combined.groupBy(
        *dimensions, F.when(~F.col("alone"), F.col("email")).alias("shared_email")
    ).agg(F.count("*").alias("rows"), F.count(single_segment_email).alias("own_emails"))
    sizes = partial_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("people_count"),
        (F.sum("own_emails") + F.count_distinct("shared_email")).alias(
            "distinct_emails"
        ),
    )
    return sizes.select("rolled_up", *dimensions, "people_count", "distinct_emails")


def aggregate_population_grid(people: DataFrame) -> DataFrame:
    """Compute population and mean age per one-degree grid cell. Rows without valid coordinates share a null cell."""
    cells = people.select(
        "age",
        floor_coordinate(F.col("latitude"), MAX_LATITUDE).alias("lat_cell"),
        floor_coordinate(F.col("longitude"), MAX_LONGITUDE).alias("lon_cell"),
    )
    has_coordinates = F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull()
    mean_age = F.try_divide(
        F.sum(to_wide_decimal(F.col("age"))).cast("double"), F.count("age")
    )
    by_cell = cells.groupBy(
        *(
            F.when(has_coordinates, F.col(name)).alias(name)
            for name in ("lat_cell", "lon_cell")
        )
    )
    return by_cell.agg(F.count("*").alias("people_count"), mean_age.alias("mean_age"))


def birth_month_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's birth month distribution with the global one, for campaign timing."""
    return compute_birth_month_shares(read_table(spark, data_dir, "people"))


def birthday_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the birthday campaign recipients partitioned by country, and read the export back."""
    recipients = find_upcoming_birthdays(
        read_table(spark, data_dir, "people"), CAMPAIGN_START
    )
    return export_by_country(
        recipients, "birthdays", scratch_path(spark, "campaign")
    ).read()["birthdays"]


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each marketing segment."""
    return compute_segment_sizes(read_table(spark, data_dir, "people"))


def population_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population and mean age on a latitude/longitude grid."""
    return aggregate_population_grid(read_table(spark, data_dir, "people"))
