"""Exports keep columns that the declared schema does not name, and bad result lines are set aside."""

import json
import os

import pytest
from pyspark.sql import functions as F

from paperlens.operators.projection import project_2d
from paperlens.plans import bibliometrics, stream_jobs
from paperlens.sources import read_table
from paperlens.sources.tables import read_papers_json


def test_exports_keep_undeclared_columns(spark, sf0001, scratch_dir):
    read_table(spark, sf0001, "paper_meta").withColumn("extra", F.concat(F.lit("x"), "id")).write.parquet(
        os.path.join(scratch_dir, "paper_meta.parquet"))
    out = os.path.join(scratch_dir, "by-tag")
    bibliometrics.cs_subcategory_export(spark, scratch_dir, out=out)
    for records in (bibliometrics.category_papers(spark, scratch_dir), bibliometrics.cs_paper_export(spark, scratch_dir),
                    stream_jobs.stream_cs_paper_export(spark, scratch_dir), spark.read.json(out)):
        assert records.where("extra = concat('x', id)").count() == records.count() > 0


def test_hyphened_fields_of_a_dump_keep_their_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dump.json")
    with open(path, "w") as file:
        file.write(json.dumps({"id": "1", "journal-ref": "J 1", "report-no": "R 1"}) + "\n")
        file.write(json.dumps({"id": "2", "journal_ref": "J 2"}) + "\n")
    rows = read_papers_json(spark, path).orderBy("id").select("journal_ref", "report_no").collect()
    assert [tuple(r) for r in rows] == [("J 1", "R 1"), ("J 2", None)]


def test_a_projection_that_does_not_converge_is_an_error(spark):
    rows = [("t", str(i), 64, [i % 64, (i * 7 + 1) % 64 or 1], [1.0 + i % 5, 2.0]) for i in range(200)]
    rows = [(c, d, n, sorted(set(ix)), v[: len(set(ix))]) for c, d, n, ix, v in rows]
    vectors = spark.createDataFrame(
        rows, "corpus string, doc_id string, size int, indices array<int>, values array<double>")
    with pytest.raises(RuntimeError, match="t did not converge"):
        project_2d(vectors, max_rounds=1)
