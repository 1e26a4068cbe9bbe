"""Table-level jobs: each reads the stored tables under ``root`` and returns a DataFrame."""
