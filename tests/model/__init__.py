"""Reference implementations that compute each job's expected output row by row in plain Python, without the library."""
