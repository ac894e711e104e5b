"""Spreading hot join keys over several tasks.

A sort-merge join sends every row of a key to one task. When one key holds a
large share of a side (an order header copied many times, an order with a very
large number of lines), that task does the work of the whole join. Adaptive
execution splits such partitions only when a stage holds a single join of two
shuffled inputs; the fact joins three inputs to orders in one stage, so it
spreads hot keys itself:

0. **Only for large inputs.** Below ``min_input_bytes`` of input files the
   whole join fits in a few tasks, so no key can dominate and the plain join
   runs; the size is read from the file system for the DataFrames' input files.
1. **Find hot keys.** A small sample of both sides' keys is counted; keys whose
   estimated row count reaches ``hot_rows`` are hot. The hot-key table is cut to
   the ``max_hot_keys`` heaviest keys (deterministically, so every use sees the
   same set) and is therefore safe to broadcast whatever the data size. A key
   beyond the cut simply takes the ordinary path; results never depend on the
   sample, only the plan does.
2. **Salt.** Every row gets a salt bucket: 0 for ordinary keys. A hot key gets
   as many buckets as its estimated rows divided by ``rows_per_bucket``
   (at least 2, at most ``max_buckets``), so a key holding a third of a huge
   table is cut into correspondingly many pieces. Each row of the heavy side
   gets one bucket (from its row id), and each row of the light side is
   replicated into all of the key's buckets. The join runs on (key, bucket),
   so the hot key's rows are shuffled to that many tasks, and every heavy row
   still meets every light row of its key exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
LIGHT_IS_LEFT = "__left_is_light"
BUCKETS = "__buckets"


@dataclass(frozen=True)
class HotKeyPolicy:
    """How hot keys are found and spread.

    Salting applies when the join's input files hold at least
    ``min_input_bytes``. ``sample_fraction`` of each side's keys is counted; a
    key whose estimated rows reach ``hot_rows`` is hot; at most
    ``max_hot_keys`` keys are spread, each over its estimated rows divided by
    ``rows_per_bucket`` tasks (between 2 and ``max_buckets``).
    """

    min_input_bytes: int = 1 << 30
    sample_fraction: float = 0.001
    hot_rows: int = 2_000_000
    max_hot_keys: int = 10_000
    rows_per_bucket: int = 250_000
    max_buckets: int = 100_000
    seed: int = 17


DEFAULT_HOT_KEYS = HotKeyPolicy()


# Past this many input files the inputs count as large without summing their sizes.
MANY_FILES = 2000


def inputs_reach(frames: list[DataFrame], min_bytes: int) -> bool:
    """True when the files read by ``frames`` hold at least ``min_bytes`` (stops summing once reached)."""
    if min_bytes <= 0:
        return True
    files = sorted({f for df in frames for f in df.inputFiles()})
    if len(files) > MANY_FILES:
        return True
    spark = frames[0].sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
        if total >= min_bytes:
            return True
    return False


def hot_keys(left: DataFrame, right: DataFrame, key: str, policy: HotKeyPolicy) -> DataFrame:
    """(key, __left_is_light, __buckets): the hot keys of a join, whether the left side is the
    lighter one there, and how many buckets the key is spread over.

    At most ``policy.max_hot_keys`` rows, so the result may be broadcast.
    """
    f = policy.sample_fraction

    def sampled(df: DataFrame, side: int) -> DataFrame:
        keys = df.select(key).where(F.col(key).isNotNull())
        if f < 1.0:
            keys = keys.sample(fraction=f, seed=policy.seed)
        return keys.withColumn("__side", F.lit(side))

    counts = (
        sampled(left, 0)
        .unionByName(sampled(right, 1))
        .groupBy(key)
        .agg(F.count_if(F.col("__side") == 0).alias("__left_n"), F.count_if(F.col("__side") == 1).alias("__right_n"))
    )
    threshold = policy.hot_rows * min(f, 1.0)
    heavier = F.greatest("__left_n", "__right_n")
    return (
        counts.where(heavier >= threshold)
        .orderBy(heavier.desc(), F.col(key).asc())
        .limit(policy.max_hot_keys)
        .select(
            key,
            (F.col("__left_n") < F.col("__right_n")).alias(LIGHT_IS_LEFT),
            F.least(
                F.lit(policy.max_buckets),
                F.greatest(F.lit(2), F.ceil(heavier / F.lit(min(f, 1.0) * policy.rows_per_bucket))),
            )
            .cast("int")
            .alias(BUCKETS),
        )
    )


def _all_buckets(policy: HotKeyPolicy) -> Column:
    return F.sequence(F.lit(0), F.col(BUCKETS) - 1)


def _buckets(policy: HotKeyPolicy, every: Column, own: Column) -> Column:
    """Bucket 0 for ordinary keys; for hot keys every bucket where ``every`` holds, else ``own``."""
    hot_buckets = F.when(every, _all_buckets(policy)).otherwise(own)
    return F.explode(F.when(F.col(LIGHT_IS_LEFT).isNull(), F.array(F.lit(0))).otherwise(hot_buckets))


def own_bucket(policy: HotKeyPolicy) -> Column:
    """One of the key's buckets per row, spread evenly by the row's id (stable when a task is retried on the same input split)."""
    return F.array(F.pmod(F.monotonically_increasing_id(), F.col(BUCKETS).cast("long")).cast("int"))


def salt_left(df: DataFrame, hot: DataFrame, key: str, policy: HotKeyPolicy) -> DataFrame:
    """The left side with its salt buckets (replicated where it is the light side of a hot key)."""
    tagged = df.join(F.broadcast(hot), key, "left")
    return tagged.withColumn(SALT, _buckets(policy, F.col(LIGHT_IS_LEFT), own_bucket(policy))).drop(BUCKETS)


def salt_right(df: DataFrame, hot: DataFrame, key: str, policy: HotKeyPolicy) -> DataFrame:
    """A right side with its salt buckets (replicated where it is the light side of a hot key)."""
    tagged = df.join(F.broadcast(hot), key, "left")
    return tagged.withColumn(SALT, _buckets(policy, ~F.col(LIGHT_IS_LEFT), own_bucket(policy))).drop(LIGHT_IS_LEFT, BUCKETS)


def salt_lookup(df: DataFrame, hot: DataFrame, key: str, policy: HotKeyPolicy) -> DataFrame:
    """A side with at most one row per key, replicated into every bucket of each hot key."""
    tagged = df.join(F.broadcast(hot), key, "left")
    every = F.when(F.col(LIGHT_IS_LEFT).isNull(), F.array(F.lit(0))).otherwise(_all_buckets(policy))
    return tagged.withColumn(SALT, F.explode(every)).drop(LIGHT_IS_LEFT, BUCKETS)
