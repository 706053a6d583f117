"""Spark ML models trained on the same signals that the detection rules use."""
