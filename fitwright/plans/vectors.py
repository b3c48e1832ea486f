"""Similarity search over a stored table of vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.operators.neighbours import (
    approximate_neighbours,
    is_valid_vector,
    find_nearest_neighbours,
)
from fitwright.sources.tables import read_table

EMBEDDING_DIM = 64
N_NEIGHBOURS = 10


def vector_nearest(
    spark: SparkSession, folder: str, query_id: int | None = None, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return the ``k`` nearest neighbours of a query vector by cosine similarity.

    The query defaults to the valid vector with the lowest ID.
    """
    vectors = _read_valid_vectors(spark, folder)
    if query_id is None:
        query_id = vectors.agg(F.min("id")).first()[0]
    return find_nearest_neighbours(vectors, query_id, k).withColumnRenamed(
        "id", "vec_id"
    )


def approx_vector_neighbours(
    spark: SparkSession, folder: str, k: int = N_NEIGHBOURS, tolerance: float = 0.03
) -> DataFrame:
    """Find approximate nearest neighbours for every vector without an all-pairs comparison.

    The mean similarity is at most ``tolerance`` below that of the exact nearest neighbours.
    """
    neighbours = approximate_neighbours(
        _read_valid_vectors(spark, folder), k, tolerance
    ).edges
    return neighbours.toDF("vec_id", "rank", "neighbour_id", "similarity")


def _read_valid_vectors(spark: SparkSession, folder: str) -> DataFrame:
    vectors = read_table(spark, folder, "embeddings").toDF("id", "vector")
    return vectors.filter(is_valid_vector(vectors.vector, EMBEDDING_DIM))
