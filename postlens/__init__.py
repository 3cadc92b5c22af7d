"""postlens: Spark jobs for collecting, cleaning, scoring and reporting on social-media posts
about tracked companies.

Every job is a function from DataFrames to a DataFrame (``operators``), built from column
expressions (``functions``) and table readers and writers (``sources``). ``plans`` wires the
jobs to a folder of landed tables, and ``streaming`` runs the incremental versions.
"""

import sys as _sys

try:
    # Python UDF bodies defined in this package are shipped with each task, so executors
    # need no installed copy of the package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # older pyspark without the hook
    pass
