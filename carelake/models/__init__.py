"""Machine learning alternatives to rule-based scoring."""
