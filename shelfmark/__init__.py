"""shelfmark: merge and analyse a multi-source anime catalog with Spark.

Three raw listings (a paged REST API, a paged GraphQL API and a CSV export)
are conformed to one 17-column master schema, merged by catalog id with a
per-column source priority and a consensus score, stored as Parquet and
queried: title search, rankings, studio and genre statistics, random picks,
health reports, crawl audits and streaming refreshes.

Every job is a plain function from DataFrames (or a tables folder) to a
DataFrame, built from Spark's own operators so that Catalyst plans it and it
runs unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
