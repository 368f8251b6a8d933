"""Training and tuning of MLlib random forests that predict the sourcing quadrant."""
