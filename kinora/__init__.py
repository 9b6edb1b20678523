"""kinora: recommendation, behaviour-log and text-stream analytics on Spark.

The package is organised as plain DataFrame functions:

* ``kinora.functions`` - Column expressions (literal-list parsing, set cosine,
  seeded hash sampling, CSV record splitting).
* ``kinora.operators`` - DataFrame -> DataFrame building blocks per domain.
* ``kinora.sources`` - table readers, snapshot and export writers, file streams.
* ``kinora.plans`` - end-to-end jobs taking ``(spark, data_dir)``.
* ``kinora.streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's Python functions inside Spark tasks.

    Pandas UDFs and ``applyInPandas`` functions defined here are pickled by
    value, so executors do not need the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
