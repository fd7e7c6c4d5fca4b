"""Search and analytics over large collections of feed articles, built on Spark."""

import sys

from pyspark import cloudpickle

from feedsift.search.conditions import (
    Condition,
    all_of,
    any_of,
    near,
    phrase,
    prefix,
    starts,
    term,
)
from feedsift.search.corpus import Corpus
from feedsift.sources.store import Store
from feedsift.sources.tables import read_table

__all__ = [
    "Condition",
    "Corpus",
    "Store",
    "all_of",
    "any_of",
    "near",
    "phrase",
    "prefix",
    "read_table",
    "starts",
    "term",
]

# Pickle by value so that the few helpers that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
