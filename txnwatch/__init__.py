"""txnwatch: transaction-monitoring analytics for anti-money-laundering work, on Spark.

From a table of bank transfers the package profiles and validates the data, detects
fan-out, fan-in, round-trip and velocity patterns, builds per-account features and alert
marts, trains and explains a model that ranks accounts for investigation, measures alerts
against known labels and retrieves guidance passages.  Every operator is a plain function
from DataFrames to a DataFrame, so Catalyst sees whole plans and the work stays on the
executors.
"""

__version__ = "0.1.0"
