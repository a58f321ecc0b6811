"""Jobs that move catalog and event data between raw files and the typed source tables."""
