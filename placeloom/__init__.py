"""placeloom: Spark jobs that build and enrich place directories.

The library turns zipped place exports, a log of captured web responses and
tagged map elements into a deduplicated place table, ordering links, menu
items, a classified school directory and the reports that say what is
missing.  Every step is a DataFrame-to-DataFrame operator; the plans in
``placeloom.plans`` compose them into whole runs that write their outputs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The Python passes (archive decoding, HTML flattening) run in Spark's Python
# workers.  Pickling this package's functions by value ships their code with
# each task, so workers need no installed copy and no extra files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
