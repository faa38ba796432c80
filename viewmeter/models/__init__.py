"""Models trained on usage history."""
