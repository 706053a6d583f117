"""Fraud detection rules.

Detection has two steps. First, each transaction is enriched with *signals*: features derived from its card's earlier
transactions. Then *rules*, which are plain column expressions over a transaction and its signals, raise the alarms.
Batch and streaming jobs compute the signals differently but share the same rules.
"""
