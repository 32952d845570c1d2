"""Models trained with Spark ML: match outcomes, expected goals and playing styles."""
