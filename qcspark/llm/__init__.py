"""Operators for preparing text corpora: cleaning, classification,
deduplication, mixing and tokenisation of whole documents on Spark."""
