"""Readers and writers for directory-based tables, versioned tables, feature tables and the catalog."""
