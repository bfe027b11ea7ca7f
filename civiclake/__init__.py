"""civiclake: Spark jobs for a municipal open-data lake.

The library extracts public-data tables by period and state, aggregates them to
municipality, state or national level, names municipalities from the directory,
parses landed travel-API responses and published catalog documents, cleans
messy column types and profiles tables for charts and quality reports.

Every job is a plain function from DataFrames (or a table folder) to a
DataFrame, so Catalyst plans the whole pipeline and nothing passes through the
Spark driver except schemas and small, bounded summaries.
"""

__version__ = "0.1.0"
