"""Column expressions shared by every operator."""

from paperlens.functions.columns import (
    author_name,
    category_tags,
    corpus_name,
    is_ascii_word,
    main_category,
    submission_year,
    year_number,
)

__all__ = [
    "author_name",
    "category_tags",
    "corpus_name",
    "is_ascii_word",
    "main_category",
    "submission_year",
    "year_number",
]
