"""Readers and writers of the QC tables."""
