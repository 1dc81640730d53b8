"""Scans, sinks, declared schemas and validating loaders."""
