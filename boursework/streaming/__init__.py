"""Incremental jobs. Each processes the data that has arrived since its last run and then stops.

Checkpoints are saved inside the store. Spark replays interrupted micro-batches, and every write
here is idempotent, so each input is applied exactly once.
"""
