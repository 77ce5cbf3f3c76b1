"""donorlens: participation and retention analytics for blood-donation data on Spark.

The library turns published daily donation counts (per state and per facility)
and a granular visit log into trend, donor-lifecycle, age and cohort-retention
tables.  Every analysis is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL built-ins, so Catalyst plans it and the work runs on the
cluster; nothing is collected to the driver except one-row parameters such as
the span of years.

Packages:

* ``donorlens.sources``   -- declared schemas, table and CSV readers, writers.
* ``donorlens.functions`` -- column expressions: date bounds, age bands,
  lenient number parsing, rounding and text formatting.
* ``donorlens.operators`` -- the analyses.
* ``donorlens.plans``     -- jobs that read the tables and run one analysis,
  and the daily report bundle.
* ``donorlens.streaming`` -- incremental ingestion of republished snapshots
  and continuously maintained tables.
"""

__version__ = "0.1.0"
