"""Reading tables and writing sinks.  Only this package knows file formats."""
