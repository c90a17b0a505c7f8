"""Reading and writing the operator's tables."""
