"""Bank ledger analytics on Apache Spark: ingestion, cleaning, reports, audits, streaming and models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
