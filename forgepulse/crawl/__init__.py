"""Transform raw API responses into path tables, typed tables and work lists for the collector."""
