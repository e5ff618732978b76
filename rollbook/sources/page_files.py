"""Read and write pages of person records as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from rollbook.operators.copies import deduplicate_by_id
from rollbook.schemas import PERSON_RECORD
from rollbook.sources.pages import decode_pages, read_record
from rollbook.sources.records import flat_columns

PAGE_FILE = (
    StructType().add("page_id", LongType()).add("results", ArrayType(PERSON_RECORD))
)


def land_pages(pages: DataFrame, output_dir: str) -> None:
    """Write valid, deduplicated pages to a new directory as JSON Lines, excluding sensitive fields."""
    results = F.transform("records", read_record).alias("results")
    # Avoid filtering on ``records``: predicate pushdown would repeat the JSON parsing.
    valid_page = F.when(
        F.col("records").isNotNull(), F.array(F.struct("page_id", results))
    )
    decode_pages(deduplicate_by_id(pages, "page_id")).select(
        F.inline(valid_page)
    ).write.json(output_dir)


def read_page_folder(
    spark: SparkSession, input_dir: str, one_page_per_file: bool = False
) -> DataFrame:
    """Read a directory of pages into one row per record, with ``page_id``, ``pos`` and the flattened columns.

    Files contain one page per line, unless ``one_page_per_file`` is set. Undeclared fields are ignored, and
    a page that does not match the schema fails the read.
    """
    pages = spark.read.schema(PAGE_FILE).json(
        input_dir, mode="FAILFAST", multiLine=one_page_per_file
    )
    records = pages.select("page_id", F.posexplode("results").alias("pos", "record"))
    return records.select("page_id", "pos", "record.*").select(
        "page_id", "pos", *flat_columns()
    )
