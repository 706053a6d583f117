"""Metrics and listings displayed by the monitor, for both batch and streaming data."""
