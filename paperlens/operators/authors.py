"""Which spellings of author names belong to one person.

A short spelling such as ``berg, a`` fits many longer ones. It joins the one that writes with the same people, so
spellings are only compared where they share a co-author, never all those of a frequent family name.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from paperlens.session import cut_lineage


def plain_words(name: str | None) -> list[str]:
    """The runs of letters of a name, in lower case and without accents."""
    bare = (c for c in unicodedata.normalize("NFD", (name or "").lower()) if unicodedata.category(c) != "Mn")
    return "".join(c if c.isalpha() else " " for c in bare).split()


@F.pandas_udf(ArrayType(StringType()))
def _words(names: pd.Series) -> pd.Series:
    return names.map(plain_words)


def shortens(given: Column, other: Column) -> Column:
    """True if every word of ``given`` is the word of ``other`` at its place, or that word's first letter."""
    fits = F.zip_with(given, F.slice(other, F.lit(1), F.size(given)),
                      lambda a, b: (a == b) | (a == F.substring(b, 1, 1)))
    return (F.size(given) <= F.size(other)) & (given != other) & F.forall(fits, lambda fit: fit)


def _joins(authorships: DataFrame, spellings: DataFrame) -> DataFrame:
    """``spelling, person``: the longer spelling that each short one joins, if it joins any.

    Long author lists make very many pairs of co-authors, so these consist of numbers instead of names and are
    shuffled once, to where all similar spellings that write with the same partner meet.
    """
    similar = Window.partitionBy("family_words", F.substring(F.col("given_words")[0], 1, 1))
    numbered = cut_lineage(spellings.withColumn("number", F.monotonically_increasing_id()).select(
        "*", F.when(F.count("*").over(similar) > 1, F.min("number").over(similar)).alias("group")))
    teams = (authorships.join(numbered.select("spelling", "number", "group"), "spelling")
             .groupBy("id").agg(F.collect_list(F.struct("number", "group")).alias("team")))
    # Only spellings that look like another one need their co-authors.
    unclear = F.filter("team", lambda one: one["group"].isNotNull())
    partners = (teams.select("team.number", F.explode(unclear).alias("one"))
                .select("one", F.explode("number").alias("partner")).where("one.number != partner")
                .select("partner", "one.group", "one.number"))
    meeting = Window.partitionBy("partner", "group")
    met = (partners.repartition("partner", "group").distinct().withColumn("met", F.count("*").over(meeting)).where("met > 1")
           .groupBy("partner", "group").agg(F.collect_list("number").alias("numbers")))
    common = (met.select("numbers", F.explode("numbers").alias("short")).select("short", F.explode("numbers").alias("long"))
              .where("short != long").groupBy("short", "long").agg(F.count("*").alias("common")))
    named = lambda number, name, words: numbered.select(
        F.col("number").alias(number), F.col("spelling").alias(name), F.col("given_words").alias(words))
    fitting = (common.join(named("short", "spelling", "words"), "short").join(named("long", "person", "person_words"), "long")
               .where(shortens(F.col("words"), F.col("person_words"))))
    return fitting.groupBy("spelling").agg(F.min(F.struct(-F.col("common"), "person"))["person"].alias("person"))


def _ends(joins: DataFrame) -> DataFrame:
    """Follow every chain of joins to its end. Each join leads to a longer name, so there are no circles."""
    while True:
        joins = cut_lineage(joins)
        onward = joins.select(F.col("spelling").alias("person"), F.col("person").alias("next"))
        if joins.join(onward, "person", "left_semi").isEmpty():
            return joins
        joins = joins.join(onward, "person", "left").select("spelling", F.coalesce("next", "person").alias("person"))


def author_identities(papers: DataFrame) -> DataFrame:
    """``family, given, person, papers`` for every name, as stored, in ``authors_parsed``.

    Names are one spelling if they differ only in case, accents and punctuation. A spelling with initials or
    fewer given names joins the longer one of its family with which it shares most co-authors, at least
    one; ties go to the smaller spelling. ``person`` is the spelling where these joins end, ``papers`` the
    number of distinct papers under all names of that person. Entries without a letter in either part, such as
    collaborations, name nobody; a paper without an id counts for nobody, though its names are listed.
    """
    entries = papers.select("id", F.explode("authors_parsed").alias("parts")).select(
        "id", F.get("parts", F.lit(0)).alias("family"), F.get("parts", F.lit(1)).alias("given"))
    entries = entries.dropna(subset=["family", "given"]).distinct()
    names = entries.select("family", "given").distinct().select(
        "family", "given", _words("family").alias("family_words"), _words("given").alias("given_words"))
    names = cut_lineage(names.where("size(family_words) > 0 and size(given_words) > 0").withColumn(
        "spelling", F.concat_ws(", ", F.array_join("family_words", " "), F.array_join("given_words", " "))))
    authorships = cut_lineage(entries.where("id is not null").join(names, ["family", "given"])
                              .select("id", "spelling").distinct())
    spellings = names.select("spelling", "family_words", "given_words").distinct()
    ends = _ends(_joins(authorships, spellings))
    person = F.coalesce("person", "spelling").alias("person")
    counts = (authorships.join(ends, "spelling", "left").select("id", person).distinct()
              .groupBy("person").agg(F.count("*").alias("papers")))
    return (names.join(ends, "spelling", "left").select("family", "given", person).join(counts, "person", "left")
            .select("family", "given", "person", F.coalesce("papers", F.lit(0)).alias("papers")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
