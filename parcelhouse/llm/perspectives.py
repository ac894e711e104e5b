"""Training dialogues from every speaker's point of view.

A conversation of several speakers gives one dialogue for each of them: what that speaker says becomes the assistant's
turns, which are to be learnt, and everybody else appears as a user with a name. Instructions stay instructions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.tables import numbered

INSTRUCTION_ROLE = "system"
UNNAMED = "unknown"
#: A dialogue is rendered in parts of so many turns, which bounds a row however long a conversation runs.
PART_TURNS = 1000


def _quoted(name: Column) -> Column:
    """A name as a JSON string, so that no character of it can end the heading."""
    return F.regexp_extract(F.to_json(F.struct(name.alias("n"))), r'^\{"n":(.*)\}$', 1)


def _heading(speaker: Column, perspective: Column) -> Column:
    role = F.when(speaker == perspective, F.lit("assistant")).when(speaker == INSTRUCTION_ROLE, F.lit("system"))
    return F.concat(F.lit("<|"), role.otherwise(F.concat(F.lit("user name="), _quoted(speaker))), F.lit("|>\n"))


def _in_parts(lines: DataFrame, part_turns: int) -> DataFrame:
    """Turns of long conversations with their `part`; every later part repeats the instructions of the first."""
    key = F.coalesce(F.concat(F.lit("="), F.col("conversation").cast("string")), F.lit(""))
    turns = numbered(lines.withColumn("key", key), "key", ["line.number", "line.speaker", "line.text"])
    own = turns.select("conversation", F.floor(F.col("place") / part_turns).alias("part"), "again", "line")
    first = turns.where((F.col("place") < part_turns) & (F.col("line.speaker") == INSTRUCTION_ROLE))
    later = F.explode(F.sequence(F.lit(1), F.floor((F.col("size") - 1) / part_turns))).alias("part")
    return own.union(first.select("conversation", later, F.lit(0).alias("again"), "line"))


def rotate_perspectives(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each conversation, part and speaker: `conversation`, `part`, `speaker`, `n_turns`, `dialogue`, `learnt`.

    Turns are ordered by number, then speaker, then text; a null number counts as 0 and repeated rows stay. A null
    speaker is `unknown`, a null text is empty, and turns with a null id form one conversation. The role `system` holds
    instructions and gets no perspective, so a conversation of instructions alone gives no row. `learnt` lists the
    character spans (`start`, `stop`) of the speaker's own words with their end mark. `<|` inside a text is written
    `<\\|`, so a text can't imitate a turn. Conversations of more than `part_turns` turns come in parts of so many, counted
    by `part` from 0; each later part begins with the instructions of the first.
    """
    number = F.coalesce(turns[turn_column].cast("long"), F.lit(0))
    lines = turns.select(
        turns[id_column].alias("conversation"),
        F.lit(0).cast("long").alias("part"),
        F.lit(1).alias("again"),
        F.struct(
            number.alias("number"),
            F.coalesce(turns[role_column].cast("string"), F.lit(UNNAMED)).alias("speaker"),
            F.replace(F.coalesce(turns[text_column], F.lit("")), F.lit("<|"), F.lit("<\\|")).alias("text"),
        ).alias("line"),
    )
    speakers = lines.where(F.col("line.speaker") != INSTRUCTION_ROLE).select("conversation", F.col("line.speaker").alias("speaker")).distinct().alias("s")
    long = lines.groupBy("conversation").agg(F.count("*").alias("turns")).where(F.col("turns") > part_turns).alias("l")
    lines = lines.alias("t").join(long, F.expr("t.conversation <=> l.conversation"), "left").select("t.*", "turns")
    parted = lines.where("turns is null").drop("turns").union(_in_parts(lines.where("turns is not null").drop("turns", "part"), part_turns))
    parts = parted.groupBy("conversation", "part").agg(F.array_sort(F.collect_list(F.struct("again", "line"))).alias("lines"))
    parts = parts.withColumn("lines", F.col("lines.line")).alias("p")
    each = parts.join(speakers, F.expr("p.conversation <=> s.conversation")).select("p.conversation", "part", "lines", "speaker")

    said = lambda line: F.concat(line["text"], F.lit("<|end|>\n"))
    pieces = F.transform("lines", lambda line: F.struct(_heading(line["speaker"], F.col("speaker")).alias("heading"), said(line).alias("said"), (line["speaker"] == F.col("speaker")).alias("own")))
    each = each.withColumn("pieces", pieces)
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, stop: int>>)").alias("spans")),
        lambda done, piece: F.struct(
            (done["at"] + F.length(piece["heading"]) + F.length(piece["said"])).alias("at"),
            F.when(
                piece["own"],
                F.array_append(
                    done["spans"],
                    F.struct(
                        (done["at"] + F.length(piece["heading"])).alias("start"),
                        (done["at"] + F.length(piece["heading"]) + F.length(piece["said"]) - 1).alias("stop"),
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    dialogue = F.array_join(F.transform("pieces", lambda piece: F.concat(piece["heading"], piece["said"])), "")
    return each.select("conversation", "part", "speaker", F.size("lines").alias("n_turns"), dialogue.alias("dialogue"), spans.alias("learnt"))


def perspectives_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation in `folder` from every speaker's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet")).withColumnRenamed("conversation", "conv_id")
