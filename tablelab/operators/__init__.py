"""Generic DataFrame-to-DataFrame transformations that work on any table."""
