"""I/O for input tables, CSV sheets, saved results and scratch space."""
