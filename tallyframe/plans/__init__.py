"""End-to-end jobs. Each takes a session and the folder holding the input
tables, writes its outputs below a fresh run folder in the session's shared
checkpoint folder, and returns its result as a DataFrame."""
