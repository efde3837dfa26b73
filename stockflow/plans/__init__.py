"""End-to-end plans: each function reads the tables under a root folder and returns a result."""
