"""Models that impute missing roster data and forecast roster changes."""
