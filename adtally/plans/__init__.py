"""Change plans built from the recommendations."""
