"""tabfit: supervised learning and PCA on Spark DataFrames.

The library loads tables (Parquet, CSV, LIBSVM text, semicolon-separated
request lines), profiles and cleans them, splits them repeatably, encodes and
scales features, fits and tunes linear, logistic and neural-network models
with ``pyspark.ml``, reports model quality as DataFrames and scores new
records in batch or as a stream.

Layout:

* ``tabfit.sources``   readers and parsers for every input format
* ``tabfit.functions`` column expressions shared by the operators
* ``tabfit.operators`` table-to-table building blocks (clean, split, encode,
  fit, evaluate, score)
* ``tabfit.plans``     the end-to-end jobs, one function of
  ``(spark, data_dir)`` per job
* ``tabfit.streaming`` the streaming scorer
"""

__version__ = "0.1.0"
