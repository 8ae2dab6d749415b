"""paperlens: bibliometrics and topic discovery over paper-metadata snapshots, on Spark.

The library is a set of DataFrame-to-DataFrame functions:

* ``paperlens.functions`` - column expressions (tags, main category, first-version year, author name).
* ``paperlens.sources``   - declared schemas, readers and writers (JSON Lines, CSV, per-category folders).
* ``paperlens.operators`` - counts, rankings, trend tables, text features, clustering, projection and
  keyword reports, each a composable DataFrame transformation.
* ``paperlens.plans``     - ready-made jobs that read a folder of tables and return a result DataFrame.
* ``paperlens.streaming`` - Structured Streaming versions of the count, export and parsing jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
