"""Market basket analysis across departments."""
