"""Models that are trained and applied on the cluster."""
