"""Mutual-fund analytics on Spark.

Extract logs of a transactional fund database and four file feeds (NAV, fund
metadata, market indices and vendor ratings) are landed, checked and turned into
a star schema with performance, activity and portfolio reports. Every model is a
``DataFrame -> DataFrame`` function; loaders and change streams use Structured
Streaming.
"""

DEFAULT_AS_OF = "2026-02-02"
DEFAULT_RUN_TS = "2026-02-02 02:00:00"
