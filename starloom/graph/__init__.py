"""Static analysis of dependency graphs stored as node and edge tables. The graphs' steps are never executed."""
