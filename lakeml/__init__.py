"""lakeml: click-log classification on Spark.

Land delimited impression logs as tables, type them, profile and prune
columns, build keyed feature tables, join them into training sets, draw
reproducible class-capped samples, train, tune and evaluate Spark ML models,
and score new rows with the same feature lookups used in training.

Every operator takes and returns Spark DataFrames; only small results
(vocabularies, histograms, metrics, models) ever reach the Spark driver.
"""

__version__ = "0.1.0"
