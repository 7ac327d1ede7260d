"""I/O for reading tables and landing zone files and publishing results."""
