"""Reports on the model and on the flat table."""
