"""Whole runs: ingest, alerts, reports and the places graph, end to end."""
