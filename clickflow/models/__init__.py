"""Training, tuning, saving, registering and applying binary classifiers."""
