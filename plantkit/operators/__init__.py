"""DataFrame operators: reshape, reconcile, hierarchy, time series and metrics."""
