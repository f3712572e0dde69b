"""DataFrame-to-DataFrame operators of the three pipeline stages."""
