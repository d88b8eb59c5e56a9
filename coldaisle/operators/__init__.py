"""Domain-independent DataFrame operators. To tolerate skew, none of them sends a whole group to a single task."""
