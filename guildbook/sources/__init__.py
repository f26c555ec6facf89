"""Data I/O: table definitions, CSV uploads, JSON files, scratch storage and the versioned store."""
