"""DataFrame-to-DataFrame operators, grouped by stage of the workload."""
