"""DataFrame transformations. These operators do not write output datasets."""
