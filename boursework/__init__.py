"""Spark jobs that turn price feeds, news pages and XBRL filings into market data tables."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few helpers that run on executors are serialized with their tasks,
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
