"""Domain-independent relational operators that tolerate skewed keys."""
