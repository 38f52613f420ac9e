"""Readers for raw exports, writers for results, and tables persisted between job runs."""
