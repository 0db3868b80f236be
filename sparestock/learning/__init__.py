"""Statistical and machine learning models. Training and scoring both run on Spark."""
