"""I/O for input tables, CSV files, the warehouse and scratch storage."""
