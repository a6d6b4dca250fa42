"""pedalflow: Spark jobs for bike-share trip archives, daily ridership and weather.

Sub-packages: ``functions`` (Column builders), ``sources`` (tables and the
archive reader), ``operators`` (DataFrame -> DataFrame steps), ``plans``
(runnable jobs, stored layers, ingest, refresh, incremental upkeep) and
``streaming`` (Structured Streaming jobs).
"""
