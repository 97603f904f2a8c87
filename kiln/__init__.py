"""kiln: the data work around machine-learning models as Spark jobs.

Functions running inside Python workers (media decoding, supplied predictors) are defined in this
package. Registering the package for pickling by value ships their code with each task, so executors
need no copy of the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
