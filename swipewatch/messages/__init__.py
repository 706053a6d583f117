"""Validation and JSON serialization and deserialization of transactions and alarms."""
