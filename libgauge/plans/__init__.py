"""Business logic expressed as DataFrame transformations. These never modify stored tables."""
