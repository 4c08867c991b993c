"""Writers for CSV folders, JSON and text reports, and stored tables."""
