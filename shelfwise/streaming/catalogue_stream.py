"""New rows inserted from a stream, judged by every declared rule and against
all rows accepted before.

Each micro-batch is written under its batch id: accepted rows as a part of the
table, the others with their reason.  A batch looks only at earlier batches, so
one that is delivered again, after a failure or a restart, writes the same rows
once more in the same place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.columns import collated
from shelfwise.model import TableSpec
from shelfwise.operators.selection import fingerprint, later_duplicates
from shelfwise.operators.writes import failed_rules
from shelfwise.session import checkpoint_dir
from shelfwise.streaming.log_stream import _start


def _before(spark: SparkSession, schema: T.StructType, out_path: str, part: str, batch_id: int) -> DataFrame:
    """What earlier batches wrote."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.IntegerType())])).parquet(
        f"{out_path}/{part}").filter(F.col("batch_id") < batch_id).drop("batch_id")


def insert_batch(batch: DataFrame, batch_id: int, spec: TableSpec, parents: Mapping[str, DataFrame], out_path: str) -> None:
    """Judge and write one batch of rows with a single-column key.

    Rows come in order of key.  A row is put aside for the first reason that
    applies: ``row_rule``; ``reference``, when a parent is missing; ``unique``,
    when an earlier accepted row, of this batch or one before, has its value in
    a unique column.  Rows put aside block no later one.  A key that has arrived
    before, accepted or not, is ignored.

    Only the key and the unique columns of earlier rows are read.
    """
    spark, key = batch.sparkSession, spec.key[0]
    checkpoint_dir(spark)
    columns = spec.column_names
    accepted = _before(spark, spec.struct(), out_path, "accepted", batch_id)
    aside = _before(spark, spec.struct(), out_path, "quarantined", batch_id)
    seen = accepted.select(key).unionByName(aside.select(key))
    once = Window.partitionBy(key).orderBy(fingerprint(columns))
    new = batch.select(*columns).withColumn("_n", F.row_number().over(once)).filter("_n = 1").drop("_n").join(seen, key, "left_anti")

    reason = F.when(F.size(failed_rules(spec)) > 0, F.lit("row_rule"))
    judged = new.withColumn("rejected_because", reason)
    for fk in spec.foreign_keys:
        known = parents[fk.parent].select(F.col(fk.parent_column).alias("_p")).distinct()
        lost = F.when(F.col(fk.column).isNotNull() & F.col("_p").isNull(), F.lit("reference"))
        judged = judged.join(known, F.col(fk.column) == F.col("_p"), "left").withColumn(
            "rejected_because", F.coalesce("rejected_because", lost)).drop("_p")
    for c, compared in [(c, F.col(c)) for c in spec.unique] + [(c, collated(c)) for c in spec.unique_ci]:
        taken = accepted.select(compared.alias("_v")).filter("_v IS NOT NULL").distinct()
        judged = judged.join(taken, compared == F.col("_v"), "left").withColumn(
            "rejected_because", F.coalesce("rejected_because", F.when(F.col("_v").isNotNull(), F.lit("unique")))).drop("_v")
    judged = judged.checkpoint()
    later = later_duplicates(judged.filter("rejected_because IS NULL"), spec, key).withColumn("_later", F.lit(True))
    judged = judged.join(later, key, "left").withColumn(
        "rejected_because", F.coalesce("rejected_because", F.when(F.col("_later"), F.lit("unique")))).drop("_later")
    judged.filter("rejected_because IS NULL").select(*columns).write.mode("overwrite").parquet(f"{out_path}/accepted/batch_id={batch_id}")
    judged.filter("rejected_because IS NOT NULL").select(*columns, "rejected_because").write.mode("overwrite").parquet(
        f"{out_path}/quarantined/batch_id={batch_id}")


def start_inserts(stream: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], out_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Insert a stream of rows into the table ``<out_path>/accepted``."""
    return _start(stream, checkpoint, lambda batch, i: insert_batch(batch, i, spec, parents, out_path), "append", available_now)


def read_outcomes(spark: SparkSession, spec: TableSpec, out_path: str) -> DataFrame:
    """Key, ``outcome`` and ``reason`` of every row inserted or put aside so far."""
    key = spec.key[0]
    accepted = spark.read.schema(spec.struct()).parquet(f"{out_path}/accepted")
    aside = spark.read.schema(spec.struct().add("rejected_because", "string")).parquet(f"{out_path}/quarantined")
    return accepted.select(key, F.lit("accepted").alias("outcome"), F.lit(None).cast("string").alias("reason")).unionByName(
        aside.select(key, F.lit("quarantined").alias("outcome"), F.col("rejected_because").alias("reason")))
