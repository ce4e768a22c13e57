"""Batch jobs that validate landed rows and merge them into the silver tables."""
