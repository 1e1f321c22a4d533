"""Column-expression helpers shared by every feed."""
