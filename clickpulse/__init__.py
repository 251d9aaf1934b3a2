"""clickpulse: event-time clickstream analytics as plain functions over Spark DataFrames.

Every operator takes DataFrames and returns a DataFrame; Spark SQL and Structured
Streaming do the work. Sub-packages:

* ``sources``   -- readers for click tables, raw click lines, text and message topics
* ``sinks``     -- text, CSV, JDBC, key-value and chunked writers
* ``functions`` -- column expressions and SQL-registered functions
* ``operators`` -- windows, rankings, running aggregates, joins, lateness, timers, layout
* ``plans``     -- the analytics jobs, each a function of (spark, tables_dir)
* ``streaming`` -- the streaming forms of the jobs, with checkpoints
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers by value, so tasks run where the
    package is not installed (workers started outside the project folder)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
