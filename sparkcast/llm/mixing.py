"""Mix sources to target weights by dealing equal blocks of words.

Each source gets a target number of words by its weight, bounded by how often its words may
be repeated. The total is cut into equal blocks, and every output shard's blocks are dealt
to the sources by highest quotients (Sainte-Laguë): source ``i`` with ``s`` blocks so far
bids ``target_i / (2 s + 1)``. A source fills its blocks from its documents in a seeded
order, starting again from the first document when it runs out.

Everything is DataFrame work on one narrow row per document; no step sorts or sums a whole
source in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sparkcast.llm.words import table, word_count
from sparkcast.session import settle


@dataclass(frozen=True)
class MixSettings:
    """``block_words``: words in a block. ``shard_blocks``: blocks in an output shard.
    ``most_passes``: how often a source's words may be used. ``runs``: seeded runs that each
    source is cut into, so that word positions are summed in parallel."""

    block_words: int = 32
    shard_blocks: int = 1 << 20
    most_passes: int = 3
    runs: int = 4096
    seed: int = 17


def source_key(source: Column) -> Column:
    """A key that is never null and tells a null source from an empty one."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for sources in code-point order, null last."""
    order = W.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().select(
        "source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, most_passes: int) -> DataFrame:
    """Target words per source: shares of all words by ``weight``, none above its bound.

    ``sizes`` has one row per source: ``key, source_size, weight``. What a bounded source
    leaves over goes to the others by weight. With sources sorted by bound over weight, the
    bounded ones come first, and the words per unit of weight that the rest gets is the
    largest of the levels found by bounding all sources before each one.
    """
    bound = F.col("source_size") * F.lit(float(most_passes))
    s = (sizes.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
         .withColumn("bound", F.when(F.col("weight") > 0, bound).otherwise(0.0))
         .withColumn("full_at", F.when(F.col("weight") > 0, F.col("bound") / F.col("weight")).otherwise(0.0)))
    everyone = W.partitionBy()
    order = W.orderBy("full_at", "key")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    onward = order.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    s = s.withColumn("level", F.coalesce(F.try_divide(left, F.sum("weight").over(onward)), F.lit(0.0)))
    s = s.withColumn("level", F.max("level").over(everyone))
    return s.select("key", "source_size", F.least("bound", F.col("weight") * F.col("level")).alias("target"))


def deal_blocks(targets: DataFrame, st: MixSettings) -> DataFrame:
    """Blocks of each source in each shard: ``key, shard, from_block, to_block``.

    Shard ``k`` gets what the sources hold after ``k + 1`` shards less what they held after
    ``k``; the dealing never takes a block back. For each number of blocks, two divisors bound
    the blocks of every source from below and above, so only about two bids a source have to
    be ranked, however many blocks there are.
    """
    everyone = W.partitionBy()
    t = (targets.where(F.col("target") > 0)
         .withColumn("votes", F.sum("target").over(everyone)).withColumn("n", F.count("*").over(everyone))
         .withColumn("house", F.ceil(F.col("votes") / st.block_words)))
    t = t.withColumn("shard", F.explode(F.sequence(F.lit(0), F.floor((F.col("house") - 1) / st.shard_blocks).cast("int"))))
    t = t.withColumn("seats", F.least("house", (F.col("shard") + 1) * F.lit(st.shard_blocks).cast("long")))

    def held(seats: Column) -> Column:
        return F.floor(F.col("target") / F.col("votes") * seats + 0.5).cast("long")

    t = (t.withColumn("sure", held(F.greatest((F.col("seats") - F.col("n") / 2) * (1 - 1e-12), F.lit(0.0))))
         .withColumn("open", F.greatest(held((F.col("seats") + F.col("n") / 2) * (1 + 1e-12)), F.col("sure"))))
    t = t.withColumn("free", F.col("seats") - F.sum("sure").over(W.partitionBy("shard")))
    bids = (t.where(F.col("open") > F.col("sure"))
            .withColumn("held", F.explode(F.sequence("sure", F.col("open") - 1)))
            .withColumn("place", F.row_number().over(W.partitionBy("shard").orderBy(
                (F.col("target") / (2 * F.col("held") + 1)).desc(), "key"))))
    won = bids.where(F.col("place") <= F.col("free")).groupBy("key", "shard").agg(F.count("*").alias("won"))
    total = (t.join(won, ["key", "shard"], "left")
             .select("key", "shard", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("to_block")))
    earlier = F.lag("to_block", 1, 0).over(W.partitionBy("key").orderBy("shard"))
    return total.select("key", "shard", earlier.cast("long").alias("from_block"), "to_block")


def plan_mix(docs: DataFrame, weights: DataFrame, settings: MixSettings | None = None) -> DataFrame:
    """Decide how many words the mix takes of each document.

    ``docs`` needs ``doc_id, source, size`` (size in words; null counts as 0); ``weights`` has
    ``source, weight``, one row per source, and a source that is missing there, or whose weight
    is not above 0, is left out. Returns one row for each row of ``docs``: ``row`` (a struct of
    its columns, whatever their names), ``source_size``, ``target``, ``start`` (the document's
    first word in its source's seeded order), ``filled`` (words the source's blocks hold),
    ``taken`` and ``shard`` (where the first word taken goes; null if none is). Rows that
    repeat are separate documents. An empty table gives an empty plan.
    """
    st = settings or MixSettings()
    d = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    d = d.select("row", source_key(F.col("row.source")).alias("key"),
                 F.coalesce(F.col("row.size"), F.lit(0)).cast("long").alias("size"),
                 F.xxhash64(F.lit(st.seed), F.col("row.doc_id")).alias("draw"))
    d = d.withColumn("run", F.pmod("draw", F.lit(st.runs)))
    runs = d.groupBy("key", "run").agg(F.sum("size").alias("run_size"))
    runs = settle(runs, "mix-runs")
    sizes = runs.groupBy("key").agg(F.sum("run_size").alias("source_size"))
    w = weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"))
    targets = settle(source_targets(sizes.join(w, "key", "left"), st.most_passes), "mix-targets")
    blocks = settle(deal_blocks(targets, st), "mix-blocks")

    held = blocks.groupBy("key").agg(F.max("to_block").alias("blocks"), F.count("*").alias("shards"))
    filled = F.least(F.coalesce("blocks", F.lit(0)) * st.block_words, F.col("source_size") * st.most_passes)
    sources = targets.join(held, "key", "left").select(
        "key", "source_size", "target", filled.alias("filled"),
        F.greatest(F.ceil(F.col("blocks") / F.col("shards")), F.lit(1)).cast("long").alias("span"))
    earlier = W.partitionBy("key").orderBy("run").rowsBetween(W.unboundedPreceding, -1)
    offsets = (runs.withColumn("offset", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)))
               .join(sources, "key").drop("run_size"))

    inside = W.partitionBy("key", "run").orderBy("draw", "row.doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    d = d.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(offsets, ["key", "run"])
    d = d.withColumn("start", F.col("offset") + F.col("within"))
    full = F.coalesce(F.try_divide("filled", "source_size").cast("long"), F.lit(0))
    rest = F.col("filled") - full * F.col("source_size")
    part = F.least(F.greatest(rest - F.col("start"), F.lit(0)), F.col("size"))
    d = d.withColumn("taken", (full * F.col("size") + part).cast("long"))

    # A shard's blocks are found by equal keys: both sides are cut into spans of blocks.
    d = d.withColumn("block", F.when(F.col("taken") > 0, F.floor(F.col("start") / st.block_words)))
    d = d.withColumn("cell", F.floor(F.col("block") / F.col("span")))
    ranges = (blocks.where(F.col("to_block") > F.col("from_block")).join(sources.select("key", "span"), "key")
              .select("key", "shard", "from_block", "to_block", F.explode(F.sequence(
                  F.floor(F.col("from_block") / F.col("span")),
                  F.floor((F.col("to_block") - 1) / F.col("span")))).alias("cell")))
    d = d.alias("d").join(ranges.alias("r"), (F.col("d.key") == F.col("r.key")) & (F.col("d.cell") == F.col("r.cell"))
                          & F.col("d.block").between(F.col("r.from_block"), F.col("r.to_block") - 1), "left")
    return d.select("row", "d.source_size", "d.target", "d.start", "d.filled", "d.taken", "r.shard")


def draw_documents(plan: DataFrame) -> DataFrame:
    """The mixed documents themselves, with the columns that ``plan_mix`` was given.

    A document is returned once for each time the mix takes all of its words. The one in which a
    source's last block ends is taken whole or not at all, whichever leaves the source nearer its
    target. Documents that are not taken, or have no words, are left out.
    """
    times = F.floor(F.try_divide("taken", F.col("row.size")) + 0.5).cast("int")
    return plan.withColumn("times", times).where("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes of each, sources weighing 1, 2, 3 in turn."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = settle(docs, "document-sizes")
    plan = plan_mix(docs, cycled_weights(docs))
    return plan.select("row.doc_id", "row.size", "source_size", "target", "taken", "shard")
