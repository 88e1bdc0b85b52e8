"""Daily trip statistics kept current while trip-amount files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.data_product import INPUT_SCHEMA, calculate_trip_stats
from tessera.sources.stores import replace_folder

DEFAULT_TRIGGER = {"availableNow": True}


def daily_stats_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Streaming means per date text (state: a sum and count per date); after every
    micro-batch the stats table is rewritten from the state, so it always equals the batch
    statistics over all rows read so far."""
    stats = calculate_trip_stats(spark.readStream.schema(INPUT_SCHEMA)
                                 .option("recursiveFileLookup", "true").parquet(landing))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_folder(batch.sparkSession, table, batch.write.parquet)
    return (stats.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**(trigger or DEFAULT_TRIGGER)).start())
