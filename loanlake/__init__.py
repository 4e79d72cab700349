"""loanlake: a credit-risk data mart on Spark.

Raw loan-ledger extracts and customer feeds go through bronze, silver and gold
layers: typed and cleaned tables, delinquency measures (months on book, missed
instalments, days past due), a label store, a customer feature store, and the
portfolio reports built on them.  Every step is a DataFrame transform of
built-in Spark expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
