"""DataFrame-to-DataFrame operators of the inventory model."""
