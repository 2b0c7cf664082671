"""End-to-end jobs: each takes a session and a folder of landed tables and returns a DataFrame."""
