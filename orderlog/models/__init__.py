"""Models trained on the order tables."""
