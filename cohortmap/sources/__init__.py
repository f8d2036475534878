"""Readers for clinical and census inputs, and storage for job output tables."""
