"""Clickstream, guarantee-network and ledger analytics on PySpark."""

__version__ = "0.1.0"
