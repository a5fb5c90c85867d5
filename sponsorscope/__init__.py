"""Employer visa-sponsorship and labour-market analytics on Spark.

The package turns landed labour-condition filings, petition outcomes, market
wages and curated lookups into a scored fact table and the views built on it.
Every job is a DataFrame transformation: callers pass DataFrames (or a folder
of Parquet tables) and receive lazy DataFrames back.
"""

__all__ = ["config"]
