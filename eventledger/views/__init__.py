"""Entity views that derive the protocol's state from its events."""
