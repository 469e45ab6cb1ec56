"""Generic DataFrame-to-DataFrame operators used by the business jobs."""
