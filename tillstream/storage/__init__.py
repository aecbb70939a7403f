"""Table storage: layouts, atomic publishing and scratch space."""
