"""Reports on the feed and the catalogue. Each takes and returns DataFrames."""
