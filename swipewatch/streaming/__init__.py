"""Structured Streaming jobs. Each takes streaming DataFrames, so it runs the same on Kafka, folders and replays."""
