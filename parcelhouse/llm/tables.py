"""How the operators of this package carry rows whose columns they don't know."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Stands for a null id, so that such rows sort last.
LAST_ID = 2**63 - 1


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """`document` (a struct of every column but the text, so that no name can clash), `id`, `version` and `text`.

    `id` is never null; `version` tells different texts under one id apart.
    """
    text = docs[text_column]
    rest = [docs[c] for c in docs.columns if c != text_column]
    return docs.select(
        F.struct(*rest).alias("document"),
        F.coalesce(docs[id_column].cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )


def result_schema(source: DataFrame, columns: str) -> StructType:
    """`document` as in `source`, then `columns`."""
    return StructType([source.schema["document"], *StructType.fromDDL(columns)])


def with_text(docs: DataFrame, result: DataFrame, text_column: str, text: Column) -> DataFrame:
    """The columns of `docs` from a result that has `document`, with another text."""
    return result.select(*[text.alias(c) if c == text_column else F.col("document")[c].alias(c) for c in docs.columns])


def shared_folder(session: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share; a local session without one gets a temporary folder."""
    context = session.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(frame: DataFrame) -> DataFrame:
    """`frame`, computed now and read back from a table in the session's checkpoint folder.

    The folder is shared, so lost executors cost nothing, and later plans start from a file of known size. As with
    Spark's own checkpoints, the files stay until the folder is cleared.
    """
    session = frame.sparkSession
    path = f"{shared_folder(session)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return session.read.schema(frame.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """`rows` with their `place` in their `group` (never null) by `order`, from 0, and the group's `size`. No task sorts a whole group."""
    rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    parts = parts.withColumns({"size": F.sum("rows").over(whole), "before": F.sum("rows").over(whole.orderBy("part")) - F.col("rows")})
    placed = rows.join(parts.drop("rows"), [group, "part"])
    return placed.withColumn("place", F.col("before") + F.col("row") - F.col("first")).drop("row", "part", "first", "before")
