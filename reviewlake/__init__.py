"""Review analytics on Spark.

Business listings, reviewer profiles and reviews are turned into flat keyed
tables, a per-business review summary, a keyword index and ranked keyword
searches; a message feed of new reviews keeps a deduplicated review store and
live per-business counters current with Structured Streaming.

Every job is a DataFrame -> DataFrame function; reading and writing happen at
the edges (``reviewlake.sources``) and whole jobs live in ``reviewlake.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
