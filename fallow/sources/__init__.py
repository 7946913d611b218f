"""I/O for input tables, state, exports and email."""
