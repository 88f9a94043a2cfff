"""Mixes the sources of a corpus in given proportions and deals the mix to shuffled shards, in built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.llm.shared import stored

#: Rounds of the permutation; each moves about half of the numbers.
ROUNDS = 40


def permuted(x: Column, n: Column, *key: Column) -> Column:
    """The place of ``x`` in a permutation of 0 to ``n`` - 1 drawn by ``key``.

    Each round pairs every number with another one, and a bit drawn for the pair decides whether the two swap.
    """
    def swap(y: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, r), n) - y, n)
        return F.when(F.xxhash64(*key, r, F.greatest(y, other)) % 2 == 0, y).otherwise(other)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x, swap)


def hypergeometric(drawn: Column, marked: Column, total: Column, *key: Column,
                   then: Callable[[Column], Column] = lambda count: count) -> Column:
    """How many of ``marked`` items are among ``drawn`` ones of ``total``, at random by ``key``; ``then`` gets the count.

    Walks the counts within ten standard deviations of the mean, each with its exact probability relative
    to the first, and keeps each count with its share of all probabilities so far.
    """
    n, k, all_ = drawn.cast("double"), marked.cast("double"), F.greatest(total, F.lit(1)).cast("double")
    mean = n * k / all_
    reach = 10 * F.sqrt(mean * (1 - k / all_) * (all_ - n) / F.greatest(all_ - 1, F.lit(1.0))) + 10
    first = F.greatest(F.lit(0.0), n + k - all_, F.floor(mean - reach)).cast("bigint")
    last = F.least(n, k, F.ceil(mean + reach)).cast("bigint")

    def step(at: Column, x: Column) -> Column:
        p = at["p"] * (k - x) * (n - x) / ((x + 1) * (all_ - k - n + x + 1))
        keep = F.pmod(F.xxhash64(*key, x), F.lit(1 << 52)) / float(1 << 52) * (at["sum"] + p) < p
        return F.struct(p.alias("p"), (at["sum"] + p).alias("sum"), F.when(keep, x + 1).otherwise(at["count"]).alias("count"))

    start = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"), first.alias("count"))
    steps = F.when(last > first, F.sequence(first, last - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, step, lambda at: then(at["count"]))


def with_targets(sources: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """``sources`` with ``target``, in words.

    The sources share ``share`` times all words by weight. No target exceeds ``most`` times its source's size;
    what goes beyond that is shared by the others. Filling a source takes the level size * most / weight, so
    the sources below the common level are full and the others get the level times their weight.
    """
    everywhere = Window.partitionBy(F.lit(0))
    by_level = everywhere.orderBy("_full_at", F.asc_nulls_last("source"))
    cap = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(
        F.sum(cap).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("_weight", weight.cast("double")).withColumn("_full_at", cap / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") < F.col("_full_at"), F.col("_level"))).over(everywhere))
            .withColumn("target", F.least(cap, F.col("_level") * F.col("_weight")))
            .drop("_weight", "_full_at", "_level"))


def split_quotas(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each source's ``rank`` the array ``ends``: how many of its ``drawn`` blocks go to the shards up to each.

    A tree of halves: at each node, the left half of the shards gets its part of the node's blocks, as if
    drawn blindly from all of them. So the shards are equally large, and each holds a random mix.
    """
    nodes = sources.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "drawn"))), lambda s: s["drawn"]).alias("counts"))
    nodes = nodes.select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "counts")
    half = F.floor(F.col("shards") / 2).cast("int")
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, c: s + c)

        def draw(at: Column, count: Column) -> Column:
            """The next source draws from the places that the ones before have left."""
            key = F.lit(seed), F.col("first"), F.col("shards"), F.size(at["left"])
            return hypergeometric(at["places"], count, at["total"], *key, then=lambda found: F.struct(
                (at["places"] - found).alias("places"), (at["total"] - count).alias("total"),
                F.concat(at["left"], F.array(found)).alias("left")))

        begin = F.struct(F.floor(total * half / F.col("shards")).alias("places"), total.alias("total"),
                         F.array().cast("array<bigint>").alias("left"))
        nodes = nodes.withColumn("left", F.aggregate("counts", begin, draw, lambda at: at["left"]))
        right = F.zip_with("counts", "left", lambda c, x: c - x)
        children = F.array(F.struct(F.col("first"), half.alias("shards"), F.col("left").alias("counts")),
                           F.struct((F.col("first") + half).alias("first"), (F.col("shards") - half).alias("shards"),
                                    right.alias("counts")))
        nodes = nodes.select(F.explode(F.filter(children, lambda c: c["shards"] > 0)).alias("c")).select("c.*")
    quotas = nodes.select("first", F.posexplode("counts").alias("rank", "blocks"))
    upto = Window.partitionBy("rank").orderBy("first")
    return (quotas.withColumn("end", F.sum("blocks").over(upto)).groupBy("rank")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("first", "end"))), lambda s: s["end"]).alias("ends")))


def mix_sources(df: DataFrame, source: str, size: Column, key: str, weight: Column, share: float = 1.0, most: float = 1.0,
                shards: int = 64, block: int = 1024, seed: int = 0) -> DataFrame:
    """``df`` with the ``parts`` of each row that a mix of its sources takes.

    ``size`` counts a row's words. ``weight``, above zero, is an expression over the table of sources: ``source``,
    ``rank`` (0, 1, ... by code point, null last) and ``source_size``. The mix holds ``share`` times all words,
    and each source's target follows from its weight (see ``with_targets``).

    A source's rows stand in random order and are cut into blocks of about ``block`` words. Blocks are drawn in
    permuted order until the target is met; none is drawn again before all were drawn once. The last one is cut
    to size, so a source misses its target by a few words at most. Each block drawn goes to one shard.

    A part says which ``words`` of the row from ``start`` on go to which ``shard``, for the how manieth time
    (``copy``, from 0), and its ``place`` there: shuffled by block. ``mixed_shards`` puts them in order. Also adds ``size``,
    ``source_size`` and ``target``; columns with these names are replaced. The same rows, seed and settings give the same mix.
    Rows without words have no parts, a null source is a source like any other, repeated rows are rows of their own.
    """
    new = ["size", "source_size", "target", "parts"]
    words = F.coalesce(size, F.lit(0)).cast("bigint")
    rows = stored(df.select(F.struct(*[c for c in df.columns if c not in new]).alias("row"), F.col(source).alias("source"),
                            words.alias("size"), F.xxhash64(F.lit(seed), key, words).alias("order")), "sized")
    runs = max(1, isqrt(rows.count()))  # runs and the rows in each grow alike
    rows = rows.withColumn("run", F.pmod("order", F.lit(runs)))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    by_run = rows.groupBy("source", "run").agg(F.sum("size").alias("words"))
    by_run = by_run.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))) - 1)
    blocks = F.ceil(F.col("source_size") / block)
    length = F.col("source_size") / F.greatest("blocks", F.lit(1))
    passes = F.floor(F.col("goal") / F.greatest("source_size", F.lit(1)))
    rest = F.col("goal") - F.col("passes") * F.col("source_size")
    full = F.floor(rest / F.greatest(length, F.lit(1.0)))
    ranked = (with_targets(ranked, weight, share, most).withColumn("goal", F.round("target").cast("bigint"))
              .withColumn("blocks", blocks).withColumn("passes", passes).withColumn("full", full)
              .withColumn("last", F.round(rest - F.col("full") * length).cast("bigint"))
              .withColumn("whole", F.col("passes") * F.col("blocks") + F.col("full"))
              .withColumn("drawn", F.col("whole") + F.when(F.col("last") > 0, 1).otherwise(0)))
    ranked = stored(ranked.select("source", "source_size", "target", "rank", "blocks", "last", "whole", "drawn"), "sources")
    facts = ranked.join(split_quotas(ranked, shards, seed), "rank").withColumnRenamed("source", "_source")
    facts = by_run.join(facts, by_run["source"].eqNullSafe(facts["_source"])).drop("_source")
    facts = stored(facts.withColumnsRenamed({"source": "_source", "run": "_run"}), "runs")

    ahead = Window.partitionBy("source", "run").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("at", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    placed = placed.join(facts, placed["source"].eqNullSafe(facts["_source"]) & (placed["run"] == facts["_run"]))
    return placed.withColumn("at", F.col("at") + F.col("before")).select(
        "row.*", "size", "source_size", "target", _parts(shards, seed).alias("parts"))


def _parts(shards: int, seed: int) -> Column:
    """The parts of a row that covers the words ``at`` to ``at + size`` of its source."""
    at, size, blocks = F.col("at"), F.col("size"), F.col("blocks")
    base, longer = F.floor(F.col("source_size") / blocks), F.col("source_size") % blocks  # the first blocks have a word more

    def begin(b: Column) -> Column:
        return b * base + F.least(b, longer)

    def block_of(word: Column) -> Column:
        return F.greatest(F.floor(word / (base + 1)), F.floor((word - longer) / base))

    def draws(b: Column) -> Column:
        copies = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("drawn") - 1) / blocks))
        return F.transform(copies, lambda c: F.struct(
            b.alias("block"), c.alias("copy"), (c * blocks + permuted(b, blocks, F.lit(seed), F.col("rank"), c)).alias("draw")))

    def shard(draw: Column) -> Column:
        """How many shards end at or before this draw, by halving steps over their ends."""
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(shards.bit_length()))])
        return F.aggregate(steps, F.lit(0), lambda s, step: F.when(
            (s + step < shards) & (F.try_element_at("ends", s + step) <= draw), s + step).otherwise(s))

    def part(d: Column) -> Column:
        start = F.greatest(at, begin(d["block"]))
        end = F.least(at + size, F.when(d["draw"] == F.col("whole"), begin(d["block"]) + F.col("last")).otherwise(begin(d["block"] + 1)))
        place = F.xxhash64(F.lit(seed), F.col("rank"), d["copy"], d["block"])
        return F.struct(shard(d["draw"]).alias("shard"), place.alias("place"), d["copy"].cast("int").alias("copy"),
                        (start - at).alias("start"), (end - start).alias("words"))

    touched = F.sequence(block_of(at), block_of(at + size - 1))
    drawn = F.filter(F.flatten(F.transform(touched, draws)), lambda d: d["draw"] < F.col("drawn"))
    parts = F.filter(F.transform(drawn, part), lambda p: p["words"] > 0)
    none = F.array().cast("array<struct<shard int, place bigint, copy int, start bigint, words bigint>>")
    return F.when((size > 0) & (F.col("drawn") > 0), parts).otherwise(none)


def mixed_shards(mix: DataFrame, shards: int = 64) -> DataFrame:
    """The mix itself: a row for each part, all parts of a shard in one partition and in shuffled order."""
    parts = mix.select("*", F.explode("parts").alias("part")).drop("parts")
    return parts.repartition(shards, "part.shard").sortWithinPartitions("part.shard", "part.place", "part.start")
