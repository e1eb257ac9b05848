"""riskloom: credit-risk analytics on Spark.

Ingests raw loan tables, profiles them, builds one feature row per applicant,
trains and evaluates a default classifier, validates and scores credit
requests in batch or as a stream, and monitors scored requests for drift.
Every job is a function from DataFrames to DataFrames; the ``plans`` package
wires them to tables stored under a folder.
"""

__version__ = "0.1.0"
