"""Features, estimators, training and scoring built on Spark ML. Fitted models are plain ``PipelineModel`` objects."""
