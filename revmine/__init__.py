"""revmine: review analytics and market-basket mining on Spark DataFrames.

Every public function takes and returns DataFrames (or writes them), so jobs
compose without intermediate files and Catalyst plans each one end to end.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
