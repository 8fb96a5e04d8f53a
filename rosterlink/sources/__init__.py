"""I/O for tables, folders, workbooks, versioned tables and scratch space."""
