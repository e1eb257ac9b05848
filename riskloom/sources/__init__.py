"""Scans and sinks: raw tables, CSV files, catalog tables, logs and exports."""
