"""Declared schemas, so no read pays for a schema-inference pass."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

VERSION_TYPE = StructType(
    [StructField("version", StringType()), StructField("created", StringType())]
)

# One metadata record of the snapshot; every field is nullable as in the source dump.
PAPER_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("submitter", StringType()),
        StructField("authors", StringType()),
        StructField("title", StringType()),
        StructField("comments", StringType()),
        StructField("journal_ref", StringType()),
        StructField("doi", StringType()),
        StructField("report_no", StringType()),
        StructField("categories", StringType()),
        StructField("license", StringType()),
        StructField("abstract", StringType()),
        StructField("versions", ArrayType(VERSION_TYPE)),
        StructField("update_date", StringType()),
        StructField("authors_parsed", ArrayType(ArrayType(StringType()))),
    ]
)

# Fields that public JSON dumps name with hyphens instead of underscores.
HYPHENED_FIELDS = ("journal_ref", "report_no")

# Raw lines of clustering result files.
PREDICTION_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
    ]
)

# The JSON object written per document by topic discovery.
PREDICTION_SCHEMA = StructType(
    [
        StructField("keywords", ArrayType(StringType())),
        StructField("scores", ArrayType(DoubleType())),
        StructField("cluster", StringType()),
    ]
)

CATEGORY_LABEL_SCHEMA = StructType(
    [StructField("category", StringType()), StructField("label", StringType())]
)
LEMMA_SCHEMA = StructType([StructField("form", StringType()), StructField("lemma", StringType())])
STOP_WORD_SCHEMA = StructType([StructField("word", StringType())])

TABLE_SCHEMAS = {
    "paper_meta": PAPER_SCHEMA,
    "prediction_lines": PREDICTION_LINE_SCHEMA,
    "category_labels": CATEGORY_LABEL_SCHEMA,
    "lemma_forms": LEMMA_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
}
