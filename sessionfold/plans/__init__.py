"""Batch jobs and reports over the quote message tables."""
