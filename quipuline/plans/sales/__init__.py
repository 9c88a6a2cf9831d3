"""Store sales: partitioned layouts, partition maintenance, partition-pruned queries, reports and statistics."""
