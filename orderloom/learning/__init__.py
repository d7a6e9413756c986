"""Models trained on order history. Each trains only on data before its cutoff date."""
