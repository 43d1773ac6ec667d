"""DataFrame-to-DataFrame operators over rate series."""
