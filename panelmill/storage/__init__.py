"""Table storage: scratch space for intermediate results and stores for published tables."""
