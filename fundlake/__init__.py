"""Fund valuation and client reporting on Apache Spark.

Each package provides DataFrame transformations. Its ``queries`` module exposes them as jobs that
read a directory of tables, with the signature ``job(spark, data_dir, ...) -> DataFrame``.
"""

__version__ = "0.1.0"
