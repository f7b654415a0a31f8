"""Continuous jobs: the batch operators applied to micro-batches of a stream."""
