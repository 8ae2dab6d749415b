"""Schemas, readers and writers."""

from paperlens.sources.schema import PAPER_SCHEMA, PREDICTION_LINE_SCHEMA, TABLE_SCHEMAS
from paperlens.sources.tables import (
    read_corpora,
    read_counts,
    read_papers,
    read_papers_json,
    read_table,
    register_views,
)

__all__ = [
    "PAPER_SCHEMA",
    "PREDICTION_LINE_SCHEMA",
    "TABLE_SCHEMAS",
    "read_corpora",
    "read_counts",
    "read_papers",
    "read_papers_json",
    "read_table",
    "register_views",
]
