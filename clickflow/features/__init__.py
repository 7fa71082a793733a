"""Feature tables and key-based feature lookups for training and scoring."""
