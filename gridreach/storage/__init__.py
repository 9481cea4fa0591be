"""Storage layer: atomically published folders, catalogue tables and tables written in incremental batches."""
