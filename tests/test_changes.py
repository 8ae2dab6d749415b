"""Comparing two metadata dumps. All records below are made up for the tests."""

from paperlens.operators.changes import snapshot_changes

SCHEMA = "id string, title string, doi string, authors_parsed array<array<string>>"
OLD = [("same", "A", None, [["x", None]]), ("same", "A", None, [["x", None]]), ("gone", "B", None, None),
       ("doi", "C", None, None), ("name", "D", "1", [["x"]]), ("swap", "E", "1", None), ("swap", "F", "2", None)]
NEW = [("same", "A", None, [["x", None]]), ("come", "B", None, None), ("doi", "C", "9", None),
       ("name", "D", "1", [["x", None]]), ("swap", "E", "2", None), ("swap", "F", "1", None)]


def _rows(df):
    return {r["id"]: (r["change"], r["fields"]) for r in df.collect()}


def test_added_removed_and_revised_papers(spark):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW))
    revised = {"doi": ("revised", ["doi"]), "name": ("revised", ["authors_parsed"]), "swap": ("revised", [])}
    assert _rows(snapshot_changes(old, new)) == revised | {"gone": ("removed", []), "come": ("added", [])}
    assert _rows(snapshot_changes(new, old)) == revised | {"gone": ("added", []), "come": ("removed", [])}
    assert _rows(snapshot_changes(old, old)) == {}
    assert _rows(snapshot_changes(old, old.withColumn("extra", old.title)))["gone"] == ("revised", ["extra"])
