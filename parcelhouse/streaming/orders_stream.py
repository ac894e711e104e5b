"""Structured Streaming over arriving order headers.

Order header files land in a folder; each stream reads them with the declared
raw schema and keeps its progress in a checkpoint folder, so a stopped stream
restarts where it left off:

* ``bronze_orders_stream`` appends every row unchanged to the bronze table via
  the Parquet file sink, whose commit log makes each batch appear exactly once,
  however often the stream is restarted.
* ``order_sla_counts_stream`` and ``daily_orders_stream`` clean each row as the
  silver layer does and keep running counts per delivery status or purchase
  date. There is no watermark: a row that arrives weeks after later purchases
  still counts for its own date. The state holds one row per status or date,
  which stays small however long the stream runs, and each batch rewrites the
  (equally small) result table, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.operators.gold import sla_status_column
from parcelhouse.operators.silver import silver_orders
from parcelhouse.plans.layers import hadoop_path, path_exists
from parcelhouse.sources.csv import READ_OPTIONS
from parcelhouse.sources.raw import raw_format, raw_path
from parcelhouse.sources.schemas import RAW_ORDERS

SLA_COUNTS_SCHEMA = "delivery_status string, orders bigint"
DAILY_COUNTS_SCHEMA = "order_date date, orders bigint"


def orders_source(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Order header files arriving in ``folder`` (Parquet or header CSV, declared schema) as a stream."""
    reader = spark.readStream.schema(RAW_ORDERS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        return reader.options(**READ_OPTIONS).option("multiLine", "false").csv(folder)
    return reader.parquet(folder)


def _raw_orders_source(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw_orders input of a raw folder as a stream, whether it is one file or a folder of files."""
    fmt = raw_format(spark, raw_dir, "raw_orders")
    path = raw_path(raw_dir, "raw_orders", fmt)
    fs, hpath = hadoop_path(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return orders_source(spark, path, f"*.{fmt}", max_files_per_trigger, fmt)
    return orders_source(spark, raw_dir, f"raw_orders.{fmt}", max_files_per_trigger, fmt)


def bronze_orders_stream(source: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start appending streamed order headers, unchanged, to the bronze table at ``table_path``."""
    writer = source.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_path)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def order_sla_counts(orders: DataFrame) -> DataFrame:
    """Running count of cleaned orders per delivery status."""
    return silver_orders(orders).select(sla_status_column()).groupBy("delivery_status").agg(F.count(F.lit(1)).alias("orders"))


def daily_orders(orders: DataFrame) -> DataFrame:
    """Running count of cleaned orders per purchase date (rows without a purchase time are dropped)."""
    dated = silver_orders(orders).where(F.col("purchase_ts").isNotNull())
    return dated.groupBy(F.to_date("purchase_ts").alias("order_date")).agg(F.count(F.lit(1)).alias("orders"))


def counts_stream(counts: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start maintaining a running-count table at ``table_path``, rewritten after every batch."""
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read_result(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stream's stored result; empty when the input held no rows and nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_bronze_orders(spark: SparkSession, raw_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw order headers present now into bronze; return the stored table."""
    table = f"{root}/bronze/raw_orders"
    query = bronze_orders_stream(_raw_orders_source(spark, raw_dir, max_files_per_trigger), table, f"{root}/_checkpoints/bronze_raw_orders")
    query.awaitTermination()
    return _read_result(spark, table, RAW_ORDERS)


def run_order_sla_counts(spark: SparkSession, raw_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw order headers present now through the status counts; return the final counts."""
    table = f"{root}/stream/order_sla_counts"
    source = _raw_orders_source(spark, raw_dir, max_files_per_trigger)
    counts_stream(order_sla_counts(source), table, f"{root}/_checkpoints/order_sla_counts").awaitTermination()
    return _read_result(spark, table, SLA_COUNTS_SCHEMA)


def run_daily_orders(spark: SparkSession, raw_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw order headers present now through the daily counts; return the final counts."""
    table = f"{root}/stream/daily_orders"
    source = _raw_orders_source(spark, raw_dir, max_files_per_trigger)
    counts_stream(daily_orders(source), table, f"{root}/_checkpoints/daily_orders").awaitTermination()
    return _read_result(spark, table, DAILY_COUNTS_SCHEMA)
