"""End-to-end jobs: the operators chained from raw input to a written result."""
