"""Idempotent table sinks that tolerate out-of-order and duplicate batches."""
