"""Drug mention graphs and retail sales reports on Spark DataFrames.

The package cleans raw publication records, links drugs to the articles and
clinical trials whose titles name them, answers questions on that graph, and
computes revenue reports on retail transactions.  Every step is a DataFrame or
Column function built from Spark's own expressions, so the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
