"""Mix sources to target weights by capped water-filling.

Every source asks for its weight's share of the mix. A source may be repeated a few times only, so what it can't fill
is shared out again among the others by weight, until no source is over its limit. A document then enters the mix as
often as its source is repeated in whole; a seeded hash of its id and text says whether it also belongs to the last, partial
repetition. The hash below which documents belong to it is found from sums over ranges of hashes, so no task sorts a
whole source. The document at which that repetition ends is taken in part if its source would otherwise miss its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.tables import stored, with_text

MAX_EPOCHS = 3
SEED = 17
#: A source may miss its target by this share of it to keep its last document whole.
TOLERANCE = 0.02
#: The upper bits of a document's hash that name its range: 4,096 ranges.
_RANGE_SHIFT = 52
_WORDS = r"[^\x20\x09-\x0D]+"


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """`sources` (with `weight` and `source_size`) and the words that each gives to a mix as large as all sources: `target`.

    Each pass shares what capped sources leave among the others; it ends when no further source is over its cap.
    Only sums over all sources reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:
        over = F.col("weight") * level >= cap
        total, room, weight, count = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)
        ).first()
        if not weight or count == capped:
            break
        level, capped = max(level, (total - (room or 0.0)) / weight), count
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """One row per row of `docs`: `document` (all its columns), `size`, `source_size`, `target`, `copies` and `part`.

    Sizes are words: runs of anything but ASCII white space; null and empty texts have none. `weights` has `source`
    and a positive `weight`, one row for each source, null being one; documents of sources that it lacks or weighs 0
    get no copies. `copies` is how often a document enters the mix as a whole, at most `max_epochs` rounded up. `part`
    is 0 for all but one document of a source: so many of its first words are taken once more, where the whole document
    or none of it would miss the target by more than 2%. Rows that repeat both an id and its text are one document here:
    they are taken or left together.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        docs[source_column].alias("source"),
        F.coalesce(F.regexp_count(docs[text_column], F.lit(_WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(docs[id_column], docs[text_column], F.lit(seed)).alias("place"),
    )
    bits = F.shiftright("place", _RANGE_SHIFT)
    ranges = stored(rows.groupBy("source", bits.alias("range")).agg(F.sum("size").alias("range_size")))

    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")).alias("s")
    given = weights.where("weight > 0").alias("w")
    sources = stored(sizes.join(given, F.expr("s.source <=> w.source")).select("s.source", "source_size", F.col("weight").cast("double").alias("weight")))
    filled = fill_targets(sources, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    filled = filled.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    up_to = F.sum("range_size").over(Window.partitionBy("r.source").orderBy("range"))
    split = ranges.alias("r").join(filled.alias("f"), F.expr("r.source <=> f.source")).withColumn("before", up_to - F.col("range_size"))
    split = split.where("before + range_size >= rest").groupBy("f.source", "source_size", "target", "epochs", "rest")
    split = stored(split.agg(F.min_by(F.struct("range", "before"), "range").alias("edge"))).alias("e")

    # The first document that does not fit ends the last repetition: it is left out, taken as a whole or in part.
    edge = rows.withColumn("range", bits).alias("r").join(split, F.expr("r.source <=> e.source and r.range = e.edge.range"))
    edge = edge.groupBy("e.source", "place", "e.edge.before", "rest", "target").agg(F.sum("size").alias("words"))
    edge = edge.withColumn("before", F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("place")) - F.col("words"))
    ends = edge.where("before + words > rest").groupBy("source").agg(F.min_by(F.struct("place", (F.col("rest") - F.col("before")).alias("room"), "words"), "place").alias("end")).alias("l")
    cuts = split.join(ends, F.expr("e.source <=> l.source"), "left").select("e.source", "source_size", "target", "epochs", "end")
    whole = F.col("end.room") * 2 >= F.col("end.words")
    miss = F.when(whole, F.col("end.words") - F.col("end.room")).otherwise(F.col("end.room"))
    share = F.when(miss > F.lit(TOLERANCE) * F.col("target"), F.col("end.room") / F.col("end.words"))
    cuts = cuts.select("source", "source_size", "target", "epochs", F.col("end.place").alias("last"), (share.isNull() & whole).alias("whole"), share.alias("share"))

    result = rows.alias("r").join(stored(cuts).alias("c"), F.expr("r.source <=> c.source"), "left")
    inside = F.when(F.col("place") == F.col("last"), F.col("whole")).otherwise(F.coalesce(F.col("place") < F.col("last"), F.lit(True)))
    copies = F.least(F.coalesce(F.col("epochs") + inside.cast("long"), F.lit(0)), F.ceil(F.lit(float(max_epochs)))).cast("int")
    part = F.when(F.col("place") == F.col("last"), F.round(F.col("size") * F.col("share")).cast("long"))
    return result.select("document", "size", "source_size", "target", copies.alias("copies"), F.coalesce(part, F.lit(0)).alias("part"))


def _first_words(text: Column, words: Column) -> Column:
    """A text up to the end of a word."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), words.cast("int")), "")


def rotating_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), source_column: str = "source") -> DataFrame:
    """Weights dealt in turn to the sources in the order of their code points, null last."""
    names = docs.select(F.col(source_column).alias("source")).distinct()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return names.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))


def mixed_documents(docs: DataFrame, weights: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as the mix takes it; a text that it takes in part is cut after a word."""
    mixed = mix_sources(docs, weights, text_column=text_column, **options).where("copies > 0 or part > 0")
    parts = F.array_repeat(F.lit(0).cast("long"), F.col("copies"))
    repeated = mixed.select("document", F.explode(F.when(F.col("part") > 0, F.array_append(parts, F.col("part"))).otherwise(parts)).alias("words"))
    text = F.col("document")[text_column]
    return with_text(docs, repeated, text_column, F.when(F.col("words") > 0, _first_words(text, F.col("words"))).otherwise(text))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document in `folder` the mix of its sources takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(docs, rotating_weights(docs))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies") + F.col("part")).alias("taken"))
