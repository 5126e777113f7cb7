"""shopfloor: a Spark-native retail dataset generator, loader and analytics library.

The library turns stored person-feed pages and a product catalogue into a
consistent star schema (people, items, transactions), writes and reads the
CSV directories that carry it, loads them into target tables, and reports on
the purchase data.  Every job is a DataFrame plan; the caller owns the
SparkSession.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
