"""Data quality checks for invalid data and potential data loss in exports, the feed and the model."""
