"""Column-expression builders shared by the jobs."""
