"""Preparation of text collections for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns): exact and near duplicates, benchmark passages, toxicity,
quality, language, secrets, language-model scores, packing, sharding and
importance resampling. Two more work on vectors: near duplicates and codes.
``jobs`` applies each of them to the tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
