"""Ship the library's Python helper functions to Spark executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def make_task_function(func: Callable, *args: object) -> Callable:
    """Bind a function's leading arguments and register its code to be pickled by value.

    Executors then need numpy and pyarrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return lambda data: func(*args, data)
