"""Models trained on stored order lines."""
