"""A fraud analytics warehouse for an online shop, built on Apache Spark.

Jobs take ``(spark, source)`` and return a DataFrame. ``source`` is a directory containing the shop's tables as
Parquet, or a mapping from table name to DataFrame.

* ``plans``: the star schema, from extraction to the quality report, and incremental merges.
* ``quality``: constraint checks and reconciliations of the source data.
* ``analytics``: fraud breakdowns, rule-based detection and account networks.
* ``models``: machine learning models for fraud scoring.
* ``streaming``: summaries and alerts updated by Structured Streaming.

These packages build on ``schemas``, ``functions``, ``storage``, ``operators`` and ``sources``, each of which depends
only on those listed before it.
"""

__version__ = "0.2.0"
