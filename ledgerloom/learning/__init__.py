"""Machine learning models trained on the staged ledger and saved to score later loads."""
