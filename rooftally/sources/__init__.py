"""I/O for input tables, the CSV drop folder, output tables and scratch storage."""
