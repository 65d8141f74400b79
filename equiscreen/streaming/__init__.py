"""Incremental jobs: the bar and profile merges fed by a stream of deliveries."""
