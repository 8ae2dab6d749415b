"""Columns that no operator knows keep their values, whatever their names."""

import pytest

import corpus_pipeline
from paperlens.llm.page_text import extract_page_text
from paperlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.test_corpus_pipeline import documents

NAMES = ["crawl date", "crawl.host", "Key", "key_", "shared", "_of", "of", "Words", "size", "_words", "_size", "_key", "row", "id",
         "draw", "component", "bucket", "star", "digest", "target", "passes", "extra", "url"]


@pytest.fixture(scope="module")
def table(spark):
    rows = [row + tuple(f"{name} of {row[0]}" for name in NAMES) for row in documents()]
    columns = ["doc_id long", "text string", "lang string", "source string", *(f"`{name}` string" for name in NAMES)]
    return spark.createDataFrame(rows, ", ".join(columns)).selectExpr("*", "cast(char_length(text) as long) as n_chars")


def unchanged(df, names=NAMES):
    rows = df.collect()
    assert rows and all(r[name] == f"{name} of {r['doc_id']}" for r in rows for name in names)
    return True


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages(table, scratch_dir, stage):
    out = stage(table.sparkSession, table, scratch_dir)
    assert out.columns == table.columns and unchanged(out)


def test_packing_ignores_them(table, scratch_dir):
    assert corpus_pipeline.pack_sequences(table.sparkSession, table, scratch_dir).count() >= table.count()


def test_operators_that_return_whole_rows(table):
    assert unchanged(remove_repeated_passages(table))
    pages = table.withColumnRenamed("text", "html").withColumnRenamed("size", "Text")
    assert unchanged(extract_page_text(pages), [name for name in NAMES if name != "size"])
