"""sortlake: a Spark-native warehouse for a recycling community app.

The package turns the app's operational tables (reports about waste, point
challenges, video and article comments, users) into a cleaned staging layer
and a star schema of four facts and nine dimensions, profiles data quality,
computes comment word clouds and sentiment distributions, generates
repeatable synthetic warehouses of any size, and keeps tables current from
streams. Everything runs as Spark DataFrame plans.

Layout:

* ``functions`` - column expressions (timestamp rule, word counts, tokens).
* ``operators`` - generic DataFrame operators (cleaning, profiling, joins,
  text analytics, sketches, generators, models).
* ``sources`` - declared schemas, readers and writers (files, CSV, JDBC,
  archives, catalog publishing).
* ``plans`` - the app's jobs: staging rules, warehouse model, dashboards,
  quality reports, refreshes.
* ``streaming`` - Structured Streaming versions of staging and counting.
"""

__version__ = "0.1.0"
