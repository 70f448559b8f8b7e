"""Jobs over a folder of tables, the load job and the versioned history store."""
