"""End-to-end jobs. Each public job takes a session and a warehouse folder of input tables."""
