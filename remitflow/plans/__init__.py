"""The model graph: staging, transformations, dimensions, facts, marts and beyond."""
