"""Author identities against a direct computation over all pairs of spellings. All names are made up for the test."""

from collections import Counter, defaultdict
from pathlib import Path

from paperlens.operators.authors import author_identities, plain_words
from paperlens.plans import bibliometrics
from paperlens.session import checkpoint_root

SCHEMA = "id string, authors_parsed array<array<string>>"


def expected(rows):
    spelling_of, papers, partners = {}, defaultdict(set), defaultdict(set)
    for paper, authors in rows:
        for entry in authors or []:
            if entry and len(entry) > 1 and all(map(plain_words, entry[:2])):
                spelling_of[tuple(entry[:2])] = tuple(tuple(plain_words(part)) for part in entry[:2])
                if paper is not None:
                    papers[paper].add(spelling_of[tuple(entry[:2])])
    for members in papers.values():
        for one in members:
            partners[one] |= members - {one}
    families = defaultdict(set)
    for one in spelling_of.values():
        families[one[0]].add(one)
    text = lambda one: ", ".join(" ".join(part) for part in one)
    joins = {}
    for family in families.values():
        for a in family:
            longer = [(-len(partners[a] & partners[b]), text(b), b) for b in family
                      if a != b and len(a[1]) <= len(b[1]) and all(x in (y, y[0]) for x, y in zip(a[1], b[1]))]
            if longer and min(longer)[0] < 0:
                joins[a] = min(longer)[2]

    def end(one):
        return end(joins[one]) if one in joins else one

    counts = Counter(person for members in papers.values() for person in {end(one) for one in members})
    return {(*name, text(end(one)), counts[end(one)]) for name, one in spelling_of.items()}, joins


def test_spellings_join_through_shared_coauthors(spark):
    rows = [
        ("1", [["Van Bérg", "A.", ""], ["Roe", "Kim"], ["Team", ""], ["Solo"], None]),
        ("2", [["van Berg", "Anna"], ["Roe", "Kim"], ["Poe", "Lee"]]),
        ("3", [["VAN BERG", "Anna Bea"], ["Poe", "Lee"]]),
        ("3", [["Van Berg", "A. B."], ["Poe", "L."]]),        # a second record of the paper
        ("4", [["Van Berg", "Arne"], ["Moe", "Sam"]]),
        ("5", [["Van Berg", "A"], ["Moe", "Sam"], ["Roe", "K"]]),
        (None, [["Doe", "Pat"], [None, "Pat"], ["Doe", None]]), ("6", None), ("6", []), ("7", [["Roe", "K-M"], ["12", "A"]]),
    ]
    rows += rows[:2]
    found = author_identities(spark.createDataFrame(rows, SCHEMA)).collect()
    want, joins = expected(rows)
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    people = {(r.family, r.given): (r.person, r.papers) for r in found}
    # "A." writes with Roe as Anna does, and Anna with Poe as Anna Bea does.
    assert people["Van Bérg", "A."] == people["van Berg", "Anna"] == ("van berg, anna bea", 4)
    assert people["Doe", "Pat"] == ("doe, pat", 0)


def test_no_papers(spark):
    assert author_identities(spark.createDataFrame([], SCHEMA)).count() == 0


def test_identities_of_the_snapshot(spark, sf001):
    papers = spark.read.parquet(f"{sf001}/paper_meta.parquet").select("id", "authors_parsed")
    want, joins = expected(papers.collect())
    found = bibliometrics.author_identities(spark, sf001).collect()
    assert joins and len(found) == len(want) and {tuple(r) for r in found} == want


def test_long_author_lists_leave_no_table_of_pairs(spark):
    authors = [[f"Berg{chr(97 + i % 20)}", f"A{chr(97 + i // 20)}", ""] for i in range(400)]
    folder = Path(checkpoint_root(spark))
    before = set(folder.rglob("*.parquet"))
    found = author_identities(spark.createDataFrame([("1", authors)], SCHEMA))
    assert found.where("papers = 1").count() == 400
    written = [spark.read.parquet(str(f)).count() for f in set(folder.rglob("*.parquet")) - before if f.is_file()]
    assert max(written) <= 400
