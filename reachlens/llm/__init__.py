"""Operators for preparing text corpora: filtering, de-duplication, decontamination, tokenising, sharding.

Functions that run inside tasks are sent with the job, so executors need the packages
that an operator uses (numpy, pyarrow, pandas, regex, xxhash) but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
