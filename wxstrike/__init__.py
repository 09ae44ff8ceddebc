"""wxstrike: enrich aircraft wildlife-strike reports with the weather observed at the time.

The library is a set of Spark DataFrame jobs:

* ``sources``    read the raw tables and files, and write the stored tables;
* ``functions``  Column expressions (time parsing, distances, weather codes, JSON);
* ``operators``  DataFrame -> DataFrame building blocks (filters, spatial and temporal joins,
                 reports, sketches, service-response handling);
* ``plans``      end-to-end jobs that take ``(spark, tables)`` where ``tables`` is the folder
                 holding the input Parquet tables, and return the job's result DataFrame;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "settings"]
