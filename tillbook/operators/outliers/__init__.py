"""Detection, explanation and treatment of sales outliers."""
