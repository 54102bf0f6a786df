"""Machine learning models trained on payments and readings."""
