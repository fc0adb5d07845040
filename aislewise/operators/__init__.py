"""Reusable DataFrame transformations. None of them write to the warehouse."""
