"""Functions that build reports from bronze, silver or gold DataFrames."""
