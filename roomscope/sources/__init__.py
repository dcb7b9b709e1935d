"""Scans and sinks: declared schemas, table loading and hand-off files."""
