"""DataFrame transformations for data preparation, hierarchies, features and accuracy metrics."""
