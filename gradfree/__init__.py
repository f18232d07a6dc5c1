"""Train, score and evaluate feed-forward classifiers on Spark without gradients."""
