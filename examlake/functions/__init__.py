"""Column expressions for time arithmetic, sketches, null checks and message decoding."""
