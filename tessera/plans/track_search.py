"""Similar tracks over the whole stored vector collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cell_search import exact_neighbours, usable_vectors
from tessera.sources.tables import read_table

WIDTH = 48


def similar_tracks_at_scale(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar tracks of every track, popular or not. Tracks without a usable vector are neither
    asked for nor found."""
    vectors = usable_vectors(read_table(spark, data_dir, "track_vectors"), "track_id", "embedding", WIDTH)
    return exact_neighbours(vectors, k).rows.select(F.col("query_id").alias("track_id"), "rank", "neighbour_id",
                                                    "score")
