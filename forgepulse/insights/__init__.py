"""Reports on the archive and on the feature table."""
