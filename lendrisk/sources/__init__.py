"""Readers for input tables and source CSV files, and storage for job outputs."""
