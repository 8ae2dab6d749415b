"""All stages of the pipeline over documents that the test makes up."""

import os
import random

import corpus_pipeline

WORDS = {"en": "the of and river stone walking morning there which house under with".split(),
         "de": "der die und Fluss Stein laufen Morgen dort welche Haus unter mit".split()}


def documents():
    rng = random.Random(1)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "en"]) for _ in range(n))
    rows = [(i, text(lang := rng.choice(["en", "de"]), 120), lang, rng.choice(["web", "wiki", None])) for i in range(150)]
    rows += [(200 + i, rows[i][1] + " end", rows[i][2], "web") for i in range(20)]
    rows += [(300, None, "en", "web"), (301, "", None, "web"), (302, "12 34", "en", "web")]
    return rows


def test_stages_keep_the_columns_and_pack_what_is_left(spark, scratch_dir):
    rows = documents()
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "cast(char_length(text) as long) as n_chars")
    table.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    docs, ids = table, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(path := os.path.join(scratch_dir, f"out-{number}"))
        docs = spark.read.parquet(path)
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == table.columns
    assert ids[0] == set(range(150)) | set(range(200, 220))
    assert ids[1] == ids[2] == set(range(150))
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.exceptAll(docs).count() == docs.exceptAll(packed).count() == 0
    empty = table.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch_dir).count() == 0


def test_every_stage_keeps_texts_without_an_id_or_with_a_shared_one(spark, scratch_dir):
    rng = random.Random(2)
    text = lambda: " ".join(rng.choice(WORDS["en"]) + rng.choice(["", "", "s", "en"]) for _ in range(120))
    rows = [(i, text(), "en", "web") for i in range(60)]
    odd = [(None, text(), "en", "web") for _ in range(6)] + [(70, text(), "en", "web") for _ in range(3)]
    copies = [(70, rows[0][1] + " end", "en", "web"), odd[0], odd[6]]
    unknown = [(None, "12 34", "en", "web"), (70, "56 78", "en", "web")]
    schema = "doc_id long, text string, lang string, source string"
    table = lambda rows: spark.createDataFrame(rows, schema).selectExpr("*", "cast(char_length(text) as long) as n_chars")
    run = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, table(rows), scratch_dir).collect()), key=str)
    pairs = lambda rows: sorted(((r[0], r[1]) for r in rows), key=str)
    assert run(corpus_pipeline.keep_known_languages, rows + odd + copies + unknown) == pairs(rows + odd + copies)
    assert run(corpus_pipeline.keep_one_of_near_duplicates, rows + odd + copies) == pairs(rows + odd)
    assert run(corpus_pipeline.cut_repeated_passages, rows + odd) == pairs(rows + odd)
    # One source takes one and a half times its words: every text once whole, some once more.
    mixed = run(corpus_pipeline.mix_to_target_weights, rows + odd + odd[:1])
    assert set(pairs(rows + odd)) <= set(mixed)
    assert abs(sum(len(t.split()) for _, t in mixed) - 1.5 * 120 * 70) <= 64
    packed = corpus_pipeline.pack_sequences(spark, table(rows + odd), scratch_dir).collect()
    assert sorted((r.doc_id for r in packed), key=str) == sorted((r[0] for r in rows + odd), key=str)
