"""Analyses of transactions, alarms and detection rules. Each takes DataFrames and returns a DataFrame."""
