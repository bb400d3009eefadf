"""Models trained on order history."""
