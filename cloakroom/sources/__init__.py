"""I/O for catalog tables, CSV exports, stream replay and temporary databases."""
