"""petalwise: train, check and apply tabular classifiers with Spark.

The library turns a labelled sample table into a reusable model artifact
(declared features, exact seeded splits, training-only scaling statistics and
an MLlib classifier saved as one ``PipelineModel``), measures it with metrics
derived from a single count table, gates it on quality thresholds, and scores
batch files or streams of records with it.

Every operator takes and returns Spark ``DataFrame`` objects; only bounded
specifications (feature catalogs, class maps, fitted statistics and metric
summaries) ever reach the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
