"""Query plan helpers shared by the operators: skew-safe joins and rankings, and materialized intermediate tables."""
