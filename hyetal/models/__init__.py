"""Statistical models of rainfall, fitted on Spark."""
