"""Jobs over stored tables: each takes a session and the folder holding the raw tables."""
