"""Batch jobs that ingest source files into tables and keep those tables up to date."""
