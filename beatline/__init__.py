"""Incident analytics and alerting on Spark.

Batch jobs turn incident, arrest, violence, offender-registry and police-station
tables into trends, arrest rates, district rankings, correlations and k-means
hotspots.  Stream jobs validate the live incident feed, keep a trailing count per
district and raise throttled alerts; every stream result also has a batch form.

Layout:

* ``beatline.sources``   -- fixed schemas, table/CSV/feed readers, result and alert stores
* ``beatline.functions`` -- column expressions (time parsing, rates, JSON truthiness)
* ``beatline.operators`` -- pure DataFrame -> DataFrame transformations
* ``beatline.plans``     -- runnable jobs that read a data folder and return results
* ``beatline.streaming`` -- Structured Streaming jobs and their sinks
"""

__version__ = "0.1.0"
