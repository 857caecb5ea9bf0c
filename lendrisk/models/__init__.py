"""MLlib pipelines for loan default classification, and utilities for scoring new borrowers."""
