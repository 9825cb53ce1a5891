"""Cohort analytics on Spark.

Finds and profiles symptom-score subtypes with k-means, votes on the number of
subtypes with cluster validity indices, traces sparse logistic regularization
paths over repeated stratified splits, and fits class-balanced logistic models
per demographic stratum with bootstrap intervals and confusion metrics.

Every operator is a function from DataFrames to DataFrames. Strata, replicates,
splits, grid steps and cluster counts are key columns, so one distributed job
covers what would otherwise be a loop over small frames.
"""

__version__ = "0.1.0"
