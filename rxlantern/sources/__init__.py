"""I/O layer: declared schemas, input tables, sinks and versioned tables."""
