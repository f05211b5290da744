"""Prepare text for LLM training: filter, deduplicate, scrub, mix and format it."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
