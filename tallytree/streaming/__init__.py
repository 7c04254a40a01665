"""Streaming jobs. Each processes newly available files into a table and returns that table."""
