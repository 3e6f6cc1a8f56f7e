"""Spark jobs that prepare wide, imbalanced, binary-labelled tables and rank their features.

The package is organised the way a Spark user composes work:

* ``sources``    reads landed delimited text, name lists and Parquet, and writes Parquet.
* ``functions``  column expressions: keyed draws, strict field parsing, row sums.
* ``operators``  ``DataFrame -> DataFrame`` steps: encoding, scaling, sampling,
                 weighting, the weight search, ranking, profiling and vector work.
* ``plans``      whole jobs over a folder of tables; each takes ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the ingest and the running statistics.
"""

__version__ = "0.1.0"
