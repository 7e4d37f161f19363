"""I/O for source tables, the table store and file exports."""
