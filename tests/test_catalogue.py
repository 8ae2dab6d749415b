"""The catalogue of papers: typed fields, one row per paper, quarantine and safe replacement."""

import datetime
import json
import os

import pytest

from paperlens.sources.catalogue import load_catalogue, read_catalogue, read_quarantine

VERSION = [{"version": "v1", "created": "Mon, 2 Apr 2007 23:59:42 GMT"}]


def write_dump(folder, name, records, *other_lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join([*(json.dumps(r, ensure_ascii=False) for r in records), *other_lines]) + "\n")
    return path


def test_fields_are_typed_and_kept(spark, scratch_dir):
    # Made-up records.
    records = [
        {"id": "a", "journal-ref": "J 1", "report_no": "R", "categories": " cs.DB  math.CO cs.DB ", "versions": VERSION,
         "authors_parsed": [["Né", "A", ""]], "acm-class": "H.2", "crawl depth": 3, "Links": {"pdf": "x"}},
        {"id": "b", "versions": [{"version": "v1", "created": "2007-02-30"}], "report-no": "S", "title": "x\ny"},
        {"id": "c", "versions": [{"version": "v1", "created": "2007-02-28"}]},
        {"id": "d", "versions": []}, {"id": 5, "versions": None, "categories": ""},
    ]
    bad = ["{not json", "", "[1]", "null", '{"title": "no id"}', '{"id": null}', '{"id": "x"} {"id": "y"}']
    out = {r.id: r for r in load_catalogue(spark, write_dump(scratch_dir, "dump.json", records, *bad), scratch_dir + "/c").collect()}
    assert set(out) == {"a", "b", "c", "d", "5"}
    a = out["a"]
    assert (a.submitted, a.categories, a.journal_ref, a.report_no) == (datetime.date(2007, 4, 2), ["cs.DB", "math.CO"], "J 1", "R")
    assert (a.acm_class, a["crawl depth"], json.loads(a.Links), a.authors_parsed) == ("H.2", "3", {"pdf": "x"}, [["Né", "A", ""]])
    assert (out["b"].report_no, out["b"].title, out["b"].submitted) == ("S", "x\ny", None)
    assert out["c"].submitted == datetime.date(2007, 2, 28) and out["d"].submitted is None and out["5"].categories == []
    rejects = read_quarantine(spark, scratch_dir + "/c").collect()
    assert sorted(r.value for r in rejects) == sorted(bad) and all(r.path.endswith("dump.json") for r in rejects)


def test_the_latest_record_of_a_paper_counts(spark, scratch_dir):
    records = [{"id": "a", "update_date": "2020-01-02", "title": "z"}, {"id": "a", "update_date": "2020-01-03", "title": None},
               {"id": "a", "update_date": "2020-01-03", "title": "Ä"}, {"id": "a", "update_date": "2020-01-03", "title": "Z"},
               {"id": "a", "title": "no date"}]
    found = load_catalogue(spark, write_dump(scratch_dir, "dump.json", records * 2), scratch_dir + "/c").collect()
    assert [(r.id, r.title) for r in found] == [("a", "Ä")]


def test_a_rerun_replaces_the_catalogue_and_an_interrupted_one_does_not(spark, scratch_dir):
    path = scratch_dir + "/c"
    with pytest.raises(FileNotFoundError):
        read_catalogue(spark, path)
    first = load_catalogue(spark, write_dump(scratch_dir, "1.json", [{"id": "a"}, {"id": "b"}]), path)
    second = load_catalogue(spark, write_dump(scratch_dir, "2.json", [{"id": "b"}, {"id": "c"}]), path)
    # Whoever still reads the old one is not disturbed.
    assert {r.id for r in first.collect()} == {"a", "b"} and {r.id for r in second.collect()} == {"b", "c"}
    # What a load leaves that ends before its success marker.
    os.makedirs(path + "/version-3/papers/_temporary")
    assert {r.id for r in read_catalogue(spark, path).collect()} == {"b", "c"}
    third = load_catalogue(spark, scratch_dir + "/1.json", path)
    assert {r.id for r in third.collect()} == {r.id for r in read_catalogue(spark, path).collect()} == {"a", "b"}
