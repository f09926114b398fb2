"""Structured Streaming form of the ledger cycle."""
