"""Market and track models: similarity, clustering, predictions and recommendations."""
