"""Rankings, yearly series and year/category matrices behind the trend charts.

Top-n keys are chosen from their all-time totals; the n keys (with their rank) then select rows of
the series through an inner join. That side has n rows, so Spark broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlens.operators.papers import filter_years, numeric_years


def top_n(counts: DataFrame, key: str, n: int = 10, count_col: str = "count") -> DataFrame:
    """``rank, key, count``: the n largest counts, ties by key ascending; null keys take no part."""
    ranked = (
        counts.where(F.col(key).isNotNull())
        .orderBy(F.desc(count_col), F.asc(key))
        .limit(n)
    )
    w = Window.orderBy(F.desc(count_col), F.asc(key))
    # At most n rows reach the window, so its single partition is bounded by n.
    return ranked.select(F.row_number().over(w).alias("rank"), key, count_col)


def year_series(counts: DataFrame, key: str | None = None) -> DataFrame:
    """Numeric yearly series: years converted to integers (others dropped) and summed per year,
    ordered by key then year."""
    keys = [key] if key else []
    series = numeric_years(counts).groupBy(*keys, "year").agg(F.sum("count").alias("count"))
    return series.orderBy(*keys, "year")


def keep_top_keys(series: DataFrame, key: str, n: int = 10, totals: DataFrame | None = None
                  ) -> DataFrame:
    """Rows of the n keys with the largest all-time total, with a ``rank`` column.

    ``totals`` (``key, count``) defaults to the series rolled up per key.
    """
    if totals is None:
        totals = series.groupBy(key).agg(F.sum("count").alias("count"))
    top = top_n(totals, key, n).select("rank", key)
    return series.join(top, key, "inner")


def ranked_year_series(series: DataFrame, key: str, n: int = 10, totals: DataFrame | None = None,
                       start: int | None = None, end: int | None = None) -> DataFrame:
    """``rank, key, year, count`` for the top-n keys, integer years only, optional inclusive range,
    ordered by rank then year. Keys are chosen over all years before the range applies."""
    rows = numeric_years(keep_top_keys(series, key, n, totals))
    if start is not None and end is not None:
        rows = filter_years(rows, start, end)
    rows = rows.groupBy("rank", key, "year").agg(F.sum("count").alias("count"))
    return rows.select(F.col("rank").cast("int"), key, F.col("year").cast("int"), "count").orderBy(
        "rank", "year"
    )


def top_author_trends(author_year_counts: DataFrame, author_counts: DataFrame, n: int = 10
                      ) -> DataFrame:
    """``rank, author, year, count`` for the n most prolific author names."""
    return ranked_year_series(author_year_counts, "author", n, totals=author_counts)


def top_category_trends(category_year_counts: DataFrame, n: int = 10, start: int | None = None,
                        end: int | None = None) -> DataFrame:
    """``rank, main_category, year, count`` for the n largest main categories over all years."""
    return ranked_year_series(category_year_counts, "main_category", n, start=start, end=end)


def year_by_category_matrix(category_year_counts: DataFrame, n: int = 10, start: int = 2004,
                            end: int = 2024) -> DataFrame:
    """Long form of a year x category matrix with gaps as 0.

    Columns ``year, main_category, position, count``: every year in range where any of the top n
    categories has tags, crossed with all n categories. ``position`` orders the categories by
    their total inside the range (ties by name). The grid is the n chosen categories, each expanded
    over the year range: at most n * (end - start + 1) cells.
    """
    key = "main_category"
    rows = ranked_year_series(category_year_counts, key, n, start=start, end=end)
    totals = category_year_counts.groupBy(key).agg(F.sum("count").alias("count"))
    chosen = top_n(totals, key, n).select(key)
    in_range = rows.groupBy(key).agg(F.sum("count").alias("_in"))
    cats = chosen.join(in_range, key, "left").fillna(0, ["_in"])
    pos = Window.orderBy(F.desc("_in"), F.asc(key))
    # ``cats`` has n rows, so the global window is bounded by n.
    cats = cats.select(key, F.row_number().over(pos).alias("position"))
    grid = cats.select(key, "position", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("year"))
    cells = rows.select("year", key, "count")
    filled = grid.join(cells, ["year", key], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("long")
    )
    year_total = F.sum("count").over(Window.partitionBy("year"))
    return (
        filled.withColumn("_year_total", year_total)
        .where(F.col("_year_total") > 0)
        .select(F.col("year").cast("int"), key, F.col("position").cast("int"), "count")
        .orderBy("year", "position")
    )


def category_by_year_matrix(subcategory_year_counts: DataFrame, subcategory_counts: DataFrame,
                            n: int = 5, start: int = 2014, end: int = 2024) -> DataFrame:
    """Long form of a category x year heatmap: ``rank, category, year, count`` for the n
    subcategories carried by most records, years in range, absent cells not filled."""
    return ranked_year_series(
        subcategory_year_counts, "category", n, totals=subcategory_counts, start=start, end=end
    )


def pivot_years(long_form: DataFrame, row_keys: list[str], start: int, end: int) -> DataFrame:
    """Pivot a ``..., year, count`` table to one column per year in ``[start, end]``; absent cells
    are null. The year list is given, so Spark does not scan for pivot values."""
    years = list(range(start, end + 1))
    return long_form.groupBy(*row_keys).pivot("year", years).agg(F.first("count")).orderBy(*row_keys)
