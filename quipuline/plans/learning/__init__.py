"""Machine learning models trained on orders, sales and the transaction log."""
