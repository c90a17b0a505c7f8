"""Structured Streaming jobs over incoming usage and ledger files."""
