"""Cross-channel advertising analytics on Apache Spark.

Loads daily Facebook, Google and TikTok exports into a single validated fact table, from which the library derives
dashboard metrics, reporting views, budget analyses and models.
"""

__version__ = "0.1.0"
