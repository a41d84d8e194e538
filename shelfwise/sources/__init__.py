"""Readers for raw inputs: feed pages, warehouse CSV objects, HTTP, database targets."""
