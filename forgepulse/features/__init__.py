"""Repository health features, computed per feature family and joined into one row per repository."""
