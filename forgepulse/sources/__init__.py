"""Input tables with declared schemas, and output tables with atomic writes."""
