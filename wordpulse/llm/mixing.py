"""Mixing the sources of a corpus to target weights, with DataFrame functions only.

1. Targets: the mix is `percent` hundredths of all words, shared by the sources'
   weights. No source gives more than `most` times its words; what it can't give
   is shared again by weight among the others.
2. Blocks: a hash deals each source's documents to at most BLOCKS blocks, in an
   order that has nothing to do with their content. A target is that many whole
   passes over the source's blocks and part of another. The block at which the
   target ends is taken document by document, then one more that fits best.
3. Shards: the blocks that a source gives, counted with repeats, are its quota.
   A binary tree splits the quotas of all sources: each node sends a random half
   of its blocks left, so the sources' counts there follow a multivariate
   hypergeometric distribution. At the leaves every output shard has its quota
   of each source, and draws that many of the source's blocks, all disjoint.
4. Rows of a shard are sorted by a hash, which shuffles them.

All random choices are hashes with a seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.llm.tables import read, saved

BLOCKS = 1024
SEED = 20240506


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, most: int = 2) -> DataFrame:
    """source, documents, source_size, target, passes and part for rows of (source, size).

    Weights go to the sources in the order of their names by code point, null last,
    again and again. `passes` is how often the whole source is taken, `part` how many
    words come on top. There is one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1))
    cap = F.col("source_size") * most
    everything = Window.partitionBy()
    by_room = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    ranked = ranked.withColumn("left", F.sum("source_size").over(everything) * percent / 100 - (F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, 0)) - cap))
    ranked = ranked.withColumn("share", F.col("left") / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    full = cap <= F.col("share") * F.col("weight")
    share = F.max(F.when(~full, F.col("share"))).over(everything)
    ranked = ranked.withColumn("target", F.when(full, cap.cast("double")).otherwise(share * F.col("weight")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    return ranked.withColumn("passes", passes).select("source", "documents", "source_size", "target", "passes", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")).alias("part"))


def shard_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Splits rows of (source, quota) among 2 ** levels shards; returns shard, source and quota."""
    nodes = quotas.select(F.lit(0).alias("shard"), "source", "quota")
    for level in range(levels):
        blocks = nodes.withColumn("block", F.explode(F.sequence(F.lit(1).cast("long"), "quota")))
        at_random = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(SEED + level), "shard", "source", "block"), "source", "block")
        half = F.count("*").over(Window.partitionBy("shard"))
        right = (F.row_number().over(at_random) * 2 > half + F.pmod("shard", F.lit(2))).cast("int")
        nodes = blocks.select((F.col("shard") * 2 + right).alias("shard"), "source").groupBy("shard", "source").agg(F.count("*").alias("quota"))
    return nodes


def same(left: Column, right: Column) -> Column:
    """Equality under which null equals null."""
    return left.eqNullSafe(right)


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, most: int = 2, levels: int = 4) -> DataFrame:
    """What the mix takes of each row of `docs` (doc_id, source, text).

    Returns doc_id, row (a hash of all columns), source, size (words), source_size,
    target (of its source, in words), taken (words, repeats counted) and shards: the
    output shard of each copy, one of 2 ** levels. A document without words or a null text has size 0 and
    may be taken too, at no cost. Null is a source like any other.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", F.xxhash64(*docs.columns).alias("row"), "source", size.alias("size")), "document-sizes")
    targets = saved(source_targets(sized, weights, percent, most), "source-targets")
    t = targets.withColumnRenamed("source", "_source")
    place = F.pmod(F.xxhash64(F.lit(SEED), F.coalesce("doc_id", "row")), F.lit(1 << 40))
    count = F.least(F.lit(BLOCKS), F.greatest(F.lit(1), F.ceil(F.col("documents") / 16)))
    placed = sized.join(t, same(sized["source"], t["_source"])).drop("_source").withColumn("place", place).withColumn("block", F.floor(F.col("place") * count / (1 << 40)))

    order = Window.partitionBy("source").orderBy("block")
    blocks = placed.groupBy("source", "block").agg(F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("part").alias("part"))
    blocks = blocks.withColumn("before", F.sum("words").over(order) - F.col("words"))
    blocks = blocks.withColumn("extra", F.when(F.col("before") + F.col("words") <= F.col("part"), 1).when(F.col("before") < F.col("part"), 2).otherwise(0))
    blocks = saved(blocks.withColumn("draws", F.col("passes") + F.least("extra", F.lit(1))), "source-blocks")

    quotas = shard_quotas(blocks.groupBy("source").agg(F.sum("draws").alias("quota")).where("quota > 0"), levels)
    drawn = quotas.withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), "quota"))).select(F.col("source").alias("_source"), "shard", F.row_number().over(Window.partitionBy("source").orderBy("shard")).alias("draw"))
    given = blocks.where("draws > 0").withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), F.col("draws").cast("long"))))
    permuted = given.select("source", "block", "turn", F.row_number().over(Window.partitionBy("source").orderBy(F.xxhash64(F.lit(SEED), "source", "block", "turn"), "block", "turn")).alias("number"))
    dealt = permuted.join(drawn, same(permuted["source"], drawn["_source"]) & (permuted["number"] == drawn["draw"]))
    dealt = dealt.groupBy("source", "block").agg(F.transform(F.array_sort(F.collect_list(F.struct("turn", "shard"))), lambda x: x["shard"]).alias("shards"))
    dealt = blocks.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "before", "extra").join(
        dealt.withColumnsRenamed({"source": "_s", "block": "_b"}), same(F.col("_source"), F.col("_s")) & (F.col("_block") == F.col("_b")), "left"
    )
    rows = placed.join(dealt, same(placed["source"], F.col("_source")) & (placed["block"] == F.col("_block")))

    last = rows.where("extra = 2").withColumn("room", F.col("part") - F.col("before"))
    one = Window.partitionBy("source")
    last = last.withColumn("fits", F.sum("size").over(one.orderBy("place", "doc_id")) <= F.col("room"))
    last = last.withColumn("room", F.col("room") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(one))
    off = F.abs(F.col("size") - F.col("room"))
    nearest = F.row_number().over(one.orderBy("fits", off, "doc_id", "row")) == 1
    last = last.withColumn("copies", F.col("passes") + (F.col("fits") | (nearest & (off < F.col("room")))).cast("int")).drop("room", "fits")
    rows = rows.where("extra <> 2").withColumn("copies", F.col("passes") + F.col("extra")).unionByName(last)
    return rows.select(
        "doc_id", "row", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), F.slice(F.coalesce("shards", F.array().cast("array<int>")), F.lit(1), F.col("copies").cast("int")).alias("shards")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of `docs`, some repeated, dealt to shards and shuffled there.

    Equal rows are taken as often as the mix takes all of them together.
    """
    key = F.coalesce("doc_id", F.lit(0)).alias("_id")
    shards = mix(docs).where(F.size("shards") > 0).groupBy(key, F.col("row").alias("_row")).agg(F.array_sort(F.flatten(F.collect_list("shards"))).alias("_shards"))
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), key, F.xxhash64(*docs.columns).alias("_row")).dropDuplicates(["_id", "_row"])
    copies = rows.join(shards, ["_id", "_row"]).select("*", F.posexplode("_shards").alias("_copy", "_shard"))
    return copies.repartition("_shard", "_id", "_row").sortWithinPartitions("_shard", F.xxhash64(F.lit(SEED), "_id", "_row", "_copy")).select("_doc.*")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document goes into a mix half as large again as the corpus, sources weighing 5, 2 and 1."""
    return mix(read(spark, tables, "documents")).select("doc_id", "size", "source_size", "target", "taken", "shards")
