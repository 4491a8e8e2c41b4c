"""DataFrame transformations built on the array, matrix and map functions."""
