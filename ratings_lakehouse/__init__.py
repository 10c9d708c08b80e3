"""Daily movie-rating metrics on Spark.

Raw rating lines and a movie catalogue are typed (bronze), validated and
enriched (silver), aggregated per day and movie (gold), measured and gated by
quality rules, and only then published as Parquet. Every step is a
DataFrame-to-DataFrame function that runs on the caller's SparkSession.
"""

__version__ = "0.1.0"
