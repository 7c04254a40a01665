"""Reading inputs and writing results: declared schemas, CSV, scratch space and stored tables."""
