"""Weather and air-quality analytics on Apache Spark.

Pollers query a provider for many stations and write each response to a landing folder as a JSON *envelope*. This
package parses the envelopes into a history table of *observations*, trains and applies random forests to predict
the air-quality index (AQI), and builds the tables for dashboards, reports and alerts, in batch or streaming mode.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
