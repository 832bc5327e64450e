"""weblake: DataFrame operators for web-log analysis and warehouse work on Spark.

Every public function takes and returns Spark DataFrames (or writes them to a
path it is given).  Nothing collects a dataset to the driver: reads, joins,
aggregations and writes all run on executors, so the same code serves a laptop
session and a large cluster.

Subpackages:

* ``functions`` -- column expressions (tokenizer, access-log layout, user-agent
  rules, address arithmetic).
* ``operators`` -- DataFrame to DataFrame transformations (log parsing and
  reports, sessions, wide-column cells, recommendations, ranking, user code).
* ``sources`` -- readers and writers: text, delimited text, file formats,
  shards, file trees, relational databases over JDBC.
* ``plans`` -- the named jobs, each a function of ``(spark, data_dir)`` that
  reads the input tables from ``data_dir`` and returns its result.
* ``streaming`` -- Structured Streaming versions of the ingest and count jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions and classes of this package that run inside Python workers
    # (pandas UDFs, mapInPandas code) are pickled with their code, so
    # executors need no installed copy of the package.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
