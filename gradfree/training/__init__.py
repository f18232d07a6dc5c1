"""The distributed training loop and the data types that describe a run."""
