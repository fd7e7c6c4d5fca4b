"""Query plan utilities shared by the operators: checkpoints, skew-resistant joins, grouping and ranking."""
