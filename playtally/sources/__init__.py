"""Log readers, and readers and writers for the tables that jobs maintain."""
