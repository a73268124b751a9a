"""Reading the tables, parsing bank feeds, and the versioned store the jobs write to."""
