"""DataFrame -> DataFrame operators of the two workloads."""
