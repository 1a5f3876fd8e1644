"""Jobs over the QC tables: each reads the input tables from a base
directory and returns or publishes DataFrames."""
