"""Reusable DataFrame operators, independent of the travel schema."""
