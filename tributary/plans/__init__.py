"""Job entry points: read input tables from a folder, run a job, return its result."""
