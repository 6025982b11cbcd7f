"""Running a stream to exhaustion with per-epoch output folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_landing(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files of ``folder``, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def epoch_path(store: str, epoch: int) -> str:
    return f"{store.rstrip('/')}/epoch={epoch:012d}"


def write_epoch(df: DataFrame, store: str, epoch: int) -> None:
    """Writes one micro-batch's output to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(epoch_path(store, epoch))


def read_epochs(spark: SparkSession, store: str, schema) -> DataFrame:
    """Every epoch written so far, with its ``epoch`` number; empty if none."""
    try:
        return spark.read.schema(schema).option("basePath", store).parquet(f"{store.rstrip('/')}/epoch=*") \
            .withColumn("epoch", F.regexp_extract(F.col("_metadata.file_path"), r"epoch=([0-9]+)", 1).cast("long"))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("long"))
        raise


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Processes everything available now, micro-batch by micro-batch, then stops."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
