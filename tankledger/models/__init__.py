"""Models trained on the history tables, with their evaluation metrics."""
