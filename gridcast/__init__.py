"""Race-winner prediction on Spark: features, training, evaluation, run tracking and publishing."""
