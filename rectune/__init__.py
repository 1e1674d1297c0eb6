"""rectune: prepare ratings, then train, evaluate and tune collaborative-filtering
recommenders with Spark DataFrames and ``pyspark.ml``.

Subpackages:

* ``sources``   -- readers for the input tables and raw export files.
* ``functions`` -- column expressions shared by many jobs (line parsing, hashing, grids).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- whole jobs that read tables from a folder and return a DataFrame.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
