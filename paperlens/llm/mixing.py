"""Mix the sources of a corpus to target weights with Sainte-Lague apportionment.

Sizes are words. Every source gets a target; the total is handed out in equal blocks of words. First
the sources compete for blocks by highest quotients, then each source's blocks go to its shards in the
same way, so every shard has an integer quota that it can fill on its own. Inside a shard the documents
stand in a seeded order and blocks are taken from the front, round and round. Everything is DataFrame
operations: no Python runs in tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paperlens.llm.workspace import Workspace, all_columns, free_name

SEPARATORS = " \t\n\x0b\x0c\r"
BLOCK_WORDS = 32
SHARD_DOCS = 2000


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than white space (0x20, 0x09-0x0D); null: 0."""
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[ \\x09-\\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeat: float) -> DataFrame:
    """``(source, source_no, source_size, shards, target)``, one row per source.

    Sources in code point order, null last, weigh ``weights``, repeating. Together the targets are
    ``share`` times all words; none is above ``max_repeat`` times its source, and what that cuts off
    goes to the others by weight. The windows see one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    every = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    per = per.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
    per = (per.withColumn("most", max_repeat * F.col("source_size"))
           .withColumn("full_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of full_at. level is what a unit of weight gets if exactly those
    # before are full; the first source that it does not overfill sets the level for all after it.
    before = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0.0))
    per = per.withColumn("level", (share * F.sum("source_size").over(every) - sum_before("most"))
                         / (F.sum("weight").over(every) - sum_before("weight")))
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))
    level = F.min(fits).over(every)["level"]
    target = F.coalesce(F.least("most", level * F.col("weight")), F.col("most")).cast("double")
    return per.select("source", "source_no", "source_size",
                      F.ceil(F.col("docs") / SHARD_DOCS).alias("shards"), target.alias("target"))


def sainte_lague(parties: DataFrame, group: list[str], party: str) -> DataFrame:
    """Add ``won``: the ``seats`` of each group dealt to its parties by the highest ``votes / (2 k - 1)``.

    ``seats`` has one value per group. Ties go to the smaller ``party``. The result of the rule lies
    within known bounds of the exact share, so only the quotients between them are ranked: about three
    per party, however many seats there are.
    """
    whole = Window.partitionBy(*group)
    share = F.col("votes") * F.col("seats") / F.sum("votes").over(whole)
    slack = F.count("*").over(whole) / (2 * F.col("seats"))
    some = (F.col("seats") > 0) & (F.sum("votes").over(whole) > 0)
    bounds = parties.withColumn(
        "sure", F.when(some, F.greatest(F.lit(0), F.floor(share * (1 - slack) - 0.5))).otherwise(0).cast("long")
    ).withColumn("most", F.when(some, F.ceil(share * (1 + slack) + 0.5)).otherwise(0).cast("long"))
    bounds = bounds.withColumn("open", F.col("seats") - F.sum("sure").over(whole))
    ranked = (bounds.where("most > sure and votes > 0")
              .select(*group, party, "votes", "open", F.explode(F.sequence(F.col("sure") + 1, "most")).alias("k"))
              .withColumn("place", F.row_number().over(
                  whole.orderBy((F.col("votes") / (2 * F.col("k") - 1)).desc(), party, "k")))
              .where("place <= open").groupBy(*group, party).agg(F.count("*").alias("more")))
    return (bounds.join(ranked, [*group, party], "left")
            .withColumn("won", F.col("sure") + F.coalesce("more", F.lit(0)))
            .drop("sure", "most", "open", "more"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, max_repeat: int = 2,
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What the mix takes of each document, one row per row of ``docs``.

    ``(<id_col>, size, source_size, target, taken, passes, extra)``: the mix takes the whole text
    ``passes`` times and its first ``extra`` words once more, ``taken`` words in all. ``target`` is the
    document's source's; see ``source_targets``. A source's taken words are within about one block of
    its target, and a document is never taken more than ``max_repeat`` times. Null and blank texts have
    size 0 and are not taken; a null source is a source of its own. Repeated rows and ids count as
    separate documents. The same rows and seed always give the same mix. The mix is dealt in blocks of ``block_words``,
    so a source with a target below half a block may get nothing.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sizes = work.save(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                  word_count(F.col(text_col)).alias("size")), "sizes")
    sources = work.save(source_targets(sizes, weights, share, max_repeat), "sources")
    # One group: all sources compete for the blocks of the whole mix.
    quotas = sainte_lague(
        sources.select(F.lit(0).alias("mix"), "source_no", F.col("target").alias("votes"),
                       F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long").alias("seats")),
        ["mix"], "source_no").select("source_no", F.col("won").alias("seats"))
    draw = F.xxhash64("id", F.lit(seed))
    placed = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop("source")
              .withColumn("draw", draw).withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed + 1)), "shards")))
    shards = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("votes"))
    shards = sainte_lague(shards.join(quotas, "source_no"), ["source_no"], "shard")
    shards = work.save(shards.select(
        "source_no", "shard", F.col("votes").alias("shard_size"),
        F.least(F.col("won") * block_words, max_repeat * F.col("votes")).alias("quota")), "shards")
    order = (Window.partitionBy("source_no", "shard").orderBy("draw", "id", "size")
             .rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("end") - F.col("size")
    rest = F.col("quota") % F.col("shard_size")
    return (placed.withColumn("end", F.sum("size").over(order)).join(shards, ["source_no", "shard"])
            .withColumn("passes", F.when(F.col("size") > 0, F.floor(F.col("quota") / F.col("shard_size")))
                        .otherwise(0).cast("int"))
            .withColumn("extra", F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least("end", rest) - start))
                        .otherwise(0).cast("long"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + F.col("extra")).alias("taken"), "passes", "extra"))


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: each document as often as ``mix`` takes it, the last time cut where it says.

    ``mix`` comes from ``mix_sources``; ids must be unique in both.
    """
    size, words = free_name(docs, "size"), free_name(docs, "words")
    trimmed = F.btrim(F.col(text_col), F.lit(SEPARATORS))
    parts = F.split(trimmed, "(?<=[ \\x09-\\x0D])(?=[^ \\x09-\\x0D])")
    start = F.rtrim(F.array_join(F.slice(parts, 1, F.col(words).cast("int")), ""))
    copies = F.concat(F.array_repeat("size", F.col("passes")),
                      F.when(F.col("extra") > 0, F.array("extra")).otherwise(F.array().cast("array<long>")))
    taken = mix.where("taken > 0").select(id_col, F.col("size").alias(size), F.explode(copies).alias(words))
    return docs.join(taken, id_col).withColumn(
        text_col, F.when(F.col(words) < F.col(size), start).otherwise(F.col(text_col))
    ).select(*all_columns(docs))
