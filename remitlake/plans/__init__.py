"""Jobs over the stored tables: each takes a session and the folder holding the
tables (plus its parameters) and returns the job's result as a DataFrame."""
