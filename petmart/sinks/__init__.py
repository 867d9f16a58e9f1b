"""Writers for star and report tables."""
