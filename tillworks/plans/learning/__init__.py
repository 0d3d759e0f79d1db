"""Jobs that train models on historical shop data and evaluate them on held-out data."""
