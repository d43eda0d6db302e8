"""Readers for point files, item streams and stored tables, plus versioned tables for job output."""
