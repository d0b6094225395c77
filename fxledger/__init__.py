"""FX spot quote ingestion and portfolio valuation on Apache Spark.

The package turns landed FX quotes into a clean rate history, keeps investors
and their FX spot lots, and values every book in US dollars in one DataFrame
plan.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions; I/O lives in :mod:`fxledger.sources`,
:mod:`fxledger.plans` and :mod:`fxledger.streaming`.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
