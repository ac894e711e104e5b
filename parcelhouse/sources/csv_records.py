"""Header CSV files of any size, read by many tasks even where quoted text spans lines.

Spark cuts a text file at byte ranges and gives each task whole lines, but whether a line break ends a record depends on
all quotes before it. So the quotes of each range are counted first. A running count over the ranges of a file says which
of them begin inside quoted text, and with that each task joins its own lines to records. A record that crosses ranges
arrives in parts, which are put together afterwards. Spark's CSV expression then parses each record by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"
TOO_MANY, TOO_FEW, BAD_VALUE = "too many fields", "too few fields", "bad value"

_RECORDS = "file long, range long, part int, record string"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in file order to records. `part` is null for a whole one, 0 for the end of one begun before the range, 1 for a begun one."""
    names, kinds = [x.split()[0] for x in _RECORDS.split(", ")], [pa.int64(), pa.int64(), pa.int32(), pa.string()]
    place, lines, inside, part, header = None, [], False, None, False
    found: list[tuple] = []
    for batch in batches:
        for file, start, begins_inside, odd, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if place != (file, start):
                if lines:
                    found.append((*place, 0 if part == 0 else 1, "\n".join(lines)))
                place, lines, inside, part, header = (file, start), [], begins_inside, 0 if begins_inside else None, start == 0
            lines.append(line)
            inside ^= odd
            if not inside:
                if not header:
                    found.append((file, start, part, "\n".join(lines)))
                lines, part, header = [], None, False
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)], names)
            found = []
    if lines:
        rows = [(*place, 0 if part == 0 else 1, "\n".join(lines))]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """`record`: the text of every record below `path` but each file's header. Quotes are doubled inside quoted text.

    One row for each range of 128 MB that begins or ends inside quoted text, two numbers wide, is broadcast. Only those
    ranges are read for the parts of records; without any, adaptive execution leaves that reading out.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"), (quotes % 2 == 1).alias("odd"), "value")

    ranges = lines.groupBy("file", "range").agg(F.count_if("odd").alias("odd"))
    through = F.sum("odd").over(Window.partitionBy("file").orderBy("range"))
    ranges = ranges.withColumn("inside", (through - F.col("odd")) % 2 == 1).withColumn("ends_inside", through % 2 == 1)
    cut = F.broadcast(ranges.where("inside or ends_inside").select("file", "range", "inside"))

    def found(lines: DataFrame) -> DataFrame:
        return lines.select("file", "range", F.coalesce("inside", F.lit(False)).alias("inside"), "odd", "value").mapInArrow(_records, _RECORDS)

    whole = found(lines.join(cut, ["file", "range"], "left")).where("part is null")
    # Each begun record and the parts that follow it, up to the next begun one.
    order = Window.partitionBy("file").orderBy("range", "part")
    crossing = found(lines.join(cut, ["file", "range"])).where("part is not null").withColumn("number", F.sum("part").over(order))
    parts = F.array_sort(F.collect_list(F.struct("range", "part", "record")))
    joined = crossing.groupBy("file", "number").agg(parts.alias("parts"))
    joined = joined.select("file", F.col("parts")[0]["range"].alias("range"), F.array_join("parts.record", "\n").alias("record"))

    text = F.regexp_replace("record", r"\r$", "")  # quoted values keep theirs, as a quote follows
    return whole.select("file", "range", "record").union(joined).select(text.alias("record")).where("record <> ''")


def field_count(record: Column) -> Column:
    """How many fields a record has: separators inside quotes don't count."""
    return F.regexp_count(F.regexp_replace(record, r'"[^"]*"', ""), F.lit(",")) + 1


def parse_records(records: DataFrame, schema: StructType, options: dict[str, str]) -> DataFrame:
    """The columns of `schema`; where `options` tolerate broken records, `_corrupt_record` holds the text of those."""
    options = options | {"multiLine": "true", "columnNameOfCorruptRecord": CORRUPT}
    if options["mode"] != "PERMISSIVE":
        return records.select(F.from_csv("record", schema.toDDL(), options).alias("row")).select("row.*")
    row = F.from_csv("record", StructType([*schema.fields, StructField(CORRUPT, StringType())]).toDDL(), options)
    # Spark's own text of a record with too many fields may end early.
    text = F.when(F.col("row")[CORRUPT].isNotNull(), F.col("record")).alias(CORRUPT)
    return records.select("record", row.alias("row")).select(*[F.col("row")[field.name].alias(field.name) for field in schema.fields], text)


def rejection_reason(record: Column, fields: int) -> Column:
    """Why a record with so many declared fields could not be parsed."""
    found = field_count(record)
    return F.when(found > fields, TOO_MANY).when(found < fields, TOO_FEW).otherwise(BAD_VALUE)
