"""Boosted-tree demand models: training, scoring, forecasting and attribution."""

from pyspark import cloudpickle

import shelfcast

# Pickle task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(shelfcast)
