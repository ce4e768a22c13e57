"""Reports and audits. Each takes the stored tables and returns a DataFrame."""
