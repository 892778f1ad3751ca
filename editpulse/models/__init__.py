"""Models trained on the edit history."""
