"""Reports across the three labelled datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.draws import SEED, TRAIN_FRACTION, in_training_split
from fitwright.operators.frames import union_all
from fitwright.sources.news import validate_news
from fitwright.sources.pages import validate_pages
from fitwright.sources.quarantine import filter_valid
from fitwright.sources.rentals import validate_rentals
from fitwright.sources.tables import read_table


def holdout_split(
    spark: SparkSession,
    folder: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each valid page, rental record and article to the ``train`` or ``test`` split."""
    records = filter_valid(_checked_records(spark, folder))
    split = F.when(
        in_training_split(records.key, train_share, seed), "train"
    ).otherwise("test")
    return records.select("dataset", "row_id", split.alias("side"))


def dataset_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all input rows by dataset and outcome: ``train``, ``test`` or the rejection reason."""
    records = _checked_records(spark, folder)
    split = F.when(in_training_split(records.key), "train").otherwise("test")
    outcome = F.coalesce("reason", split).alias("outcome")
    return records.groupBy("dataset", outcome).agg(F.count("*").alias("n_rows"))


def _checked_records(spark: SparkSession, folder: str) -> DataFrame:
    pages = validate_pages(read_table(spark, folder, "page_lines"))
    rentals = validate_rentals(read_table(spark, folder, "rental_hours"))
    news = validate_news(read_table(spark, folder, "news_lines"))
    datasets = [
        pages.selectExpr("'pages'", "line_id", "page_key", "reason"),
        rentals.selectExpr("'rentals'", "instant", "cast(instant as string)", "reason"),
        news.selectExpr("'news'", "line_id", "article_key", "reason"),
    ]
    return union_all(df.toDF("dataset", "row_id", "key", "reason") for df in datasets)
