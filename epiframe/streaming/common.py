"""Sources, epoch-partitioned sinks and run control shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving under ``path`` (a folder or a
    glob), read with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_epoch(df: DataFrame, epoch: int, path: str) -> None:
    """Write one micro-batch's rows into partition ``epoch`` of ``path``,
    replacing that partition if the batch is replayed."""
    (df.withColumn(EPOCH, F.lit(epoch).cast("bigint")).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(EPOCH).parquet(path))


def read_all_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every committed epoch of an epoch-partitioned sink."""
    with_epoch = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    return spark.read.schema(with_epoch).parquet(path).drop(EPOCH)


def read_latest_epoch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest committed epoch (for complete-mode results)."""
    with_epoch = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    rows = spark.read.schema(with_epoch).parquet(path)
    newest = rows.agg(F.max(EPOCH).alias("__newest"))
    return rows.join(newest, rows[EPOCH] == newest["__newest"], "left_semi").drop(EPOCH)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def ensure_epoch_table(spark: SparkSession, table: str, schema: T.StructType,
                       location: str) -> None:
    """An epoch-partitioned Parquet catalog table at ``location``, registered
    anew with the epochs that earlier runs of the job have written there."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")      # the files stay
    spark.sql(f"CREATE TABLE {table} ({cols}, {EPOCH} BIGINT) "
              f"USING parquet PARTITIONED BY ({EPOCH}) LOCATION '{location}'")
    if path_exists(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def insert_epoch(df: DataFrame, epoch: int, table: str) -> None:
    """Insert one micro-batch's rows as partition ``epoch`` of ``table``,
    replacing that partition if the batch is replayed."""
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.withColumn(EPOCH, F.lit(epoch).cast("bigint")).write.insertInto(table, overwrite=True)


def run(query_builder, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None):
    """Start a configured ``DataStreamWriter``.  With ``available_now`` the
    query processes everything present and stops; otherwise it keeps
    running with the given trigger.  Returns the StreamingQuery."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
