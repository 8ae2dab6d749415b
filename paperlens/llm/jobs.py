"""Jobs over the corpus tables: functions of a Spark session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.llm.language import identify_language, train_language_model
from paperlens.llm.mixing import mix_sources
from paperlens.llm.near_duplicates import near_duplicates
from paperlens.llm.packing import pack_documents
from paperlens.llm.page_text import extract_page_text
from paperlens.llm.quality import count_quality_model, draw_ids, judge_quality
from paperlens.llm.repeated_passages import remove_repeated_passages
from paperlens.llm.token_counts import count_tokens, read_vocabulary
from paperlens.llm.vector_search import quantize, top_k
from paperlens.llm.web_archive import archive_index, write_archives
from paperlens.session import scratch_folder
from paperlens.sources import read_table


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all ids, by checksum, that no classifier learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the packed training sequences, near duplicates in different ones."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicates(docs).where("doc_id is not null").select("doc_id", "component_id").distinct()
    return pack_documents(docs.join(groups, "doc_id", "left"), cluster=F.col("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs, and which of them is kept."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, shingle_words=2, similarity_percent=80)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document already has."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix takes in which small sources are repeated up to twice."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(3.0, 1.0, 2.0), share=1.5, max_repeat=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts and a verdict for every document; documents labelled as good are the trusted text.

    Ids of a bounded number of them are sent to the tasks that count, so texts are never shuffled.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = draw_ids(read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id"))
    marked = docs.join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left")
    model = count_quality_model(marked, F.col("good"))
    return judge_quality(docs, model)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(docs, train_language_model(docs.where(~held_out())))
    return found.withColumn("held_out", F.coalesce(held_out(), F.lit(False)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts and comments."""
    return extract_page_text(read_table(spark, data_dir, "pages"))


def page_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive all pages as WARC files, equal payloads once, and list what the archives hold.

    ``archive_dir`` must be new; by default it is a folder under the shared checkpoint folder.
    """
    archive_dir = archive_dir or scratch_folder(spark, "page-archive")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return archive_index(spark, archive_dir)


def token_counts(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document in a public vocabulary, by default the one in ``TOKENIZER_DIR``."""
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(file))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours, by whole-number inner product, of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn("embedding", quantize(F.col("embedding")))
    return top_k(vectors, F.col("vec_id") % 20 == 0, k=20)
