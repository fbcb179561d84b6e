"""positra: governed investment-position tables on Spark.

Three source systems report the same holdings with different keys, column
names, prices and grains. positra loads their feeds under strict schema
contracts, harmonises and unions them into an integrated (silver) table,
resolves identifiers against master data, builds a naive and a governed gold
star schema, runs data-quality checks, serves declared metrics and scores
stored answers against independent ground truth -- all as Spark DataFrame
operations that partition and shuffle like any other Spark job.
"""

__version__ = "0.1.0"
