"""From raw documents to packed training sequences, one stage after the other.

Every stage reads what the one before it wrote and returns the columns of the documents table; the last
returns the place of each text in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.llm.jobs import held_out
from paperlens.llm.language import keep_accepted, train_language_model
from paperlens.llm.mixing import mix_sources, take_mix
from paperlens.llm.near_duplicates import near_duplicates
from paperlens.llm.packing import pack_documents
from paperlens.llm.repeated_passages import remove_repeated_passages
from paperlens.llm.workspace import Workspace, all_columns, free_name
from paperlens.sources import read_table


def text_digest() -> Column:
    """A short stand-in for the text; null and empty texts differ."""
    return F.coalesce(F.md5("text"), F.lit("null"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without a letter or with an unsure result go.

    Each row is judged by its own text, also where ids are missing or shared.
    """
    model = train_language_model(docs.where(~held_out()))
    return keep_accepted(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles.

    Different texts that share an id are compared as documents of their own, after all others. Documents
    without an id are not compared. Rows that repeat both id and text are kept once.
    """
    digest = F.xxhash64("text")
    shared = Workspace(spark, "shared-ids").save(
        docs.where("doc_id is not null").groupBy("doc_id")
        .agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("low != high").select("doc_id"), "ids")
    columns, name, mark = all_columns(docs), free_name(docs, "key"), free_name(docs, "shared")
    key = F.col("doc_id")
    if not shared.isEmpty():
        docs = docs.join(shared.withColumn(mark, F.lit(True)), "doc_id", "left")
        # Above all usual ids, so that of a group the document with an id of its own is kept.
        own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
        key = F.when(F.col(mark), own).otherwise(key)
    docs = docs.withColumn(name, key)
    found = near_duplicates(docs, id_col=name, shingle_words=5, similarity_percent=80)
    dropped = found.where("not kept").select(name).distinct()
    return docs.join(dropped, name, "left_anti").dropDuplicates(["doc_id", "text"]).select(*columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else left go.

    Texts that share an id count as one document; one without an id only loses what it repeats itself.
    """
    cut = remove_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.where("size(removed_spans) = 0 or trim(text) != ''").select(*all_columns(docs))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed corpus: documents repeated or left out so that each source comes near its target.

    Documents are told apart by id and text, so those without an id or with a shared one take part.
    """
    name = free_name(docs, "key")
    # A missing id adds nothing to the key.
    keyed = docs.withColumn(name, F.concat_ws(" ", F.col("doc_id").cast("string"), text_digest()))
    # Equal rows have a row each in the mix, and each of those takes the text once.
    mixed = take_mix(keyed.dropDuplicates([name]), mix_sources(keyed, id_col=name), id_col=name)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(*all_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of text, with or without an id of its own."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet before the next reads it."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
