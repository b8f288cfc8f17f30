"""gridcast: forecast football games against betting lines and judge the forecasts, on Spark.

Every step is a DataFrame transformation over any number of leagues, seasons and weeks at once:
landing tables are conformed to declared schemas, team strength features are aggregated from
play-by-play, seven model families price spreads and totals, an ensemble blends them, and the
picks are graded, summarised and explained.
"""

import sys

from pyspark import cloudpickle

# The two grouped pandas functions (Elo replay, logistic fit) are shipped to Python workers by
# value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
