"""reviewlens: Spark-native analytics for product reviews and related observational data.

The package is organised by role:

* ``sources``   -- readers for the raw tables and files, and the stage-table store.
* ``functions`` -- scalar ``Column`` expressions (dates, tiers, tokens, names, hashes).
* ``operators`` -- DataFrame-to-DataFrame building blocks (text, statistics, bootstrap,
  ranking, matching, classification).
* ``plans``     -- the end-to-end jobs, each a function ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the review jobs.
"""

__version__ = "0.1.0"
