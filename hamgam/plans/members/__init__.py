"""Member identity resolution and change history."""
