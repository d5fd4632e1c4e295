"""Page and index stores that are updated incrementally from a crawler's change feed."""
