"""Storage readers and writers for input tables, raw files and job outputs."""
