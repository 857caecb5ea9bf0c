"""Structured Streaming jobs over the borrower update feed and the score log."""
