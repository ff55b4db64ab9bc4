"""runlife: run-to-failure sensor analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's own
expressions, so Catalyst plans them and they scale with the fleet:

* ``runlife.sources``    read stored tables and parse landed text files
* ``runlife.operators``  current readings, lifetimes, RUL, correlation, outliers,
                         distributions, signals, life stages, profiles, traces
* ``runlife.functions``  column expressions shared by the operators
* ``runlife.plans``      named reports and batch jobs over a table location
* ``runlife.streaming``  Structured Streaming versions of the ingest and monitors
"""

__version__ = "0.1.0"
