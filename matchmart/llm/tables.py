"""Read corpus tables stored as `<name>.parquet` in an input directory, and define the document key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.session import configure_session

# IDs should be unique, but the text digest distinguishes rows if an ID is duplicated.
DOCUMENT_KEY = ["doc_id", "digest"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe to pass to Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_digest() -> Column:
    return F.hash("text").alias("digest")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the `DOCUMENT_KEY` and `text` columns."""
    return documents.select(F.col("doc_id").cast("long"), text_digest(), "text")


def nest_documents(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` and nest all input columns in a `document` struct to avoid name collisions."""
    return documents.select(
        F.col("doc_id").cast("long"), text_digest(), F.struct("*").alias("document")
    )
