"""Reading accounting tables from a folder or catalog namespace, and where jobs keep state."""
