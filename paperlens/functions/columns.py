"""Scalar column expressions over the metadata snapshot.

All are built-in Spark expressions, so they stay inside whole-stage code generation and are
pushed through the optimizer like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_tags(categories: Column | str = "categories") -> Column:
    """Split the space-separated tag list at every single space.

    Doubled or trailing spaces give empty tags on purpose; a null list gives a null array, which
    ``explode`` turns into no rows.
    """
    return F.split(_col(categories), " ")


def main_category(tag: Column | str) -> Column:
    """Text before the first dot of a tag; a tag without a dot is its own main category."""
    return F.substring_index(_col(tag), ".", 1)


def submission_year(versions: Column | str = "versions") -> Column:
    """Year of the first listed version, kept as text.

    It is the fourth space-separated token of ``versions[0].created`` (``Mon, 2 Apr 2007 ...``).
    Null when the history is null or empty, ``created`` is null or has fewer than four tokens. The
    date is not parsed, so a malformed token stays its own value.
    """
    created = F.get(_col(versions), 0).getField("created")
    return F.get(F.split(created, " "), 3)


def author_name(parts: Column | str) -> Column:
    """First name part, one space, second name part, exactly as stored.

    An empty second part leaves a trailing space; an entry with fewer than two parts gives null.
    The suffix (third part) is ignored.
    """
    p = _col(parts)
    return F.concat(F.get(p, 0), F.lit(" "), F.get(p, 1))


def year_number(year: Column | str) -> Column:
    """Integer year when the text converts whole to an integer, else null."""
    return _col(year).try_cast("int")


def corpus_name(path: Column | str) -> Column:
    """Corpus of a result file: the file name without folders and without its last extension."""
    file_name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def is_ascii_word(word: Column) -> Column:
    """True for a non-empty word made only of ASCII letters (case kept)."""
    return word.rlike(r"^[A-Za-z]+\z")


def is_json_object(text: Column) -> Column:
    """True if the text is exactly one JSON object, false otherwise and for null."""
    keys = F.json_object_keys(text)
    # Text after the object, further objects included, would end or lengthen these wrappers.
    alone = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}")))) == 1))
    return F.coalesce(keys.isNotNull() & alone, F.lit(False))


def created_date(created: Column | str) -> Column:
    """The day in ``Mon, 2 Apr 2007 19:18:42 GMT`` or ``2007-04-02``, as written; anything else is null."""
    created = _col(created)
    long_form = F.regexp_extract(created, r"^[A-Z][a-z]{2}, (\d{1,2} [A-Z][a-z]{2} \d{4}) \d{2}:\d{2}:\d{2} GMT\z", 1)
    return F.when(created.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(created, "yyyy-MM-dd")).when(
        long_form != "", F.try_to_date(long_form, "d MMM yyyy"))
