"""Structured Streaming jobs for the staged orders and the stock ledger."""
