"""Incremental jobs: micro-batches merged into day-partitioned tables, resumable from a checkpoint."""
