"""Reading the raw tables under their declared schemas, and writing job outputs."""
