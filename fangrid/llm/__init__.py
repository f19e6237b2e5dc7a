"""Operators that prepare a text corpus for training language models. Nothing else in fangrid imports them.

Their tasks run NumPy and Arrow code that is pickled by value with each job, so executors do not need fangrid installed.
"""

from pyspark import cloudpickle

import fangrid

cloudpickle.register_pickle_by_value(fangrid)
