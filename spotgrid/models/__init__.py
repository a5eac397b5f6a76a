"""Statistical models fitted to the price history."""
