"""Models fitted to bars and company profiles."""
