"""Rating classifiers: training on Spark, model persistence and scoring."""
