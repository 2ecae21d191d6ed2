"""DataFrame-to-DataFrame transformations, independent of table locations."""
