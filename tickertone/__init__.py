"""Apache Spark pipelines for market prices and social media sentiment, from raw file ingestion to models and alerts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
