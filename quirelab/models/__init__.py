"""Models fitted on DataFrames: projections, clustering, topic models, word embeddings and classifiers."""
