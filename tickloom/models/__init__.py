"""Statistical models of ticks and bars, fitted on the cluster."""
