"""DataFrame-to-DataFrame operators over the film tables."""
