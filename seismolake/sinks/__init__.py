"""Writers for run partitions, exports and incrementally updated tables."""
