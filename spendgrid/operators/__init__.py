"""Storage-agnostic DataFrame transformations and their fitted statistics."""
