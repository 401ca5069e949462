"""DataFrame transformations and the models they apply."""
