"""Health monitoring and risk alerts for perpetual-futures markets, on Apache Spark.

The packages are layered; each depends only on those listed before it:

* ``functions``: column expressions.
* ``sources``: table definitions, storage and rule files.
* ``operators``: generic DataFrame operators that stay parallel under key skew.
* ``plans``: domain logic, as DataFrame transformations.
* ``jobs`` and ``streaming``: batch and streaming jobs that keep a warehouse up to date.
* ``queries``: every plan and job as a named function taking a SparkSession and a data directory.
"""

__version__ = "0.1.0"
