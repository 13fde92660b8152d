"""pesoflow: dollar-quote analytics for Argentine peso markets, on Spark.

The package turns landed JSON snapshots of crypto, bond-implied, informal and
official dollar quotes into raw tables, a unified incrementally maintained quote
history and a metrics mart of spreads, premiums and arbitrage signals, with
data-quality reports and Structured Streaming variants of the ingestion jobs.
Everything is expressed with DataFrame operations so that Catalyst plans it.
"""

__version__ = "0.1.0"
