"""Readers for raw text, CSV and zip files and for the stored registry tables."""
