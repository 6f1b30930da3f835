"""Pack documents into training sequences with a fixed maximum length."""
