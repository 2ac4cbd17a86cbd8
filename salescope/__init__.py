"""salescope: sales analytics for a distributor's star schema, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - typed readers for the raw tables, the CSV export parser, CSV export files
  read as numbered lines, and table writers.
* ``functions`` - column-level helpers (currency normalisation, exact rounding, bands, ranks).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: preparation, profiling, trends,
  customers, markets, products, measures, dashboard datasets and sketches.
* ``plans``     - end-to-end jobs that read a folder of tables, run operators and write results.
* ``streaming`` - Structured Streaming versions of the import (export lines or landed CSV
  files) and of daily market revenue.
"""

__version__ = "0.1.0"
