"""moodweave: Spark-native analytics for long-format sensing and self-report studies.

Every observation is one ``(seq, id, time, variable, value)`` row.  The package
builds the study's profiling, exploration, cleaning, feature and classification
work as lazy DataFrame plans, so Catalyst and AQE pick the physical strategy and
the same code runs on a laptop or on a large cluster.

Layout
------
``sources``    readers, validation, quarantine and stage writers
``functions``  column expressions (calendar parts, classes, report formatting)
``operators``  DataFrame -> DataFrame building blocks (profiles, quantiles,
               distributions, windows, cleaning, features, splits, models)
``plans``      named jobs over the study tables, each ``(spark, data_dir)``
``streaming``  Structured Streaming versions of ingest and running aggregates
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
