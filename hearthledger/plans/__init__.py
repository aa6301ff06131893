"""Pipeline definitions that connect the model to its sources, and jobs that build and maintain stored tables."""
