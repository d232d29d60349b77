"""Seasonal baselines and risk scoring of sensor time series on Spark.

Subpackages:

- ``functions``: column expressions (local time, calendar parts, name normalisation, risk level)
- ``operators``: DataFrame -> DataFrame steps (points, split, regression, curves, alignment)
- ``sources``: table readers, payload decoding and curve sinks
- ``plans``: the registered queries, each a function of ``(spark, base_folder)``
- ``streaming``: incremental ingest and live grading with Structured Streaming
"""
