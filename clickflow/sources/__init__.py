"""Reading landed files, and reading and writing catalog tables."""
