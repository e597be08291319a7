"""Models trained on historical texts, contacts and shifts. Each can be saved and loaded."""
