"""tabweld: consolidate delimited extracts with drifting headers into one table per batch, on Spark."""
