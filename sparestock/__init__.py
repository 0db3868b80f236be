"""Inventory replenishment on Spark: purchase planning and delivery tracking.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` and
``learning`` provide DataFrame transformations, and ``plans`` and ``streaming`` compose them into
jobs. Every job takes a Spark session and the directory containing the source tables.
"""

__version__ = "0.1.0"
