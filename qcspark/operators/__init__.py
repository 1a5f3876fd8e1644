"""DataFrame-to-DataFrame operators of the QC analysis."""
