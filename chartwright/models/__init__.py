"""Models for classification, forecasting, clustering and approximate nearest neighbour search."""
