"""cartograph: retail basket, recommendation, cross-sell graph and demand-forecast jobs on Spark.

Every public function takes and returns Spark DataFrames (or writes them), so the same code runs on a
laptop session and on a cluster. Modules:

- ``sources``   reading and writing tables and JSON record files
- ``functions`` column expressions shared by the operators (rounding, price parsing, text folding)
- ``operators`` catalog, basket, recommender, graph, forecast, cart and search operators
- ``plans``     end-to-end jobs that chain operators and write artifacts
- ``streaming`` incremental versions of the counting jobs on Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
