"""Gradient-boosted trees, trained on histograms aggregated across Spark partitions."""
