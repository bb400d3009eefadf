"""Operators that turn crawled pages and raw documents into a training corpus for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy, pyarrow and xxhash installed, but not ordermill.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
