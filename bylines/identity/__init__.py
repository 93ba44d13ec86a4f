"""Author identity resolution and affiliation history."""
