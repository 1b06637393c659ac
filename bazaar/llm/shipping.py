"""Make this library importable in the Python workers of a session's executors."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import bazaar


def ship_package(spark: SparkSession) -> SparkSession:
    """Adds the library to the session's Python files, once per Spark application."""
    sc = spark.sparkContext
    if not any(os.path.basename(f) == "bazaar.zip" for f in sc.listFiles):
        source = os.path.dirname(os.path.dirname(os.path.abspath(bazaar.__file__)))
        sc.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), "bazaar"), "zip", source, "bazaar"))
    return spark
