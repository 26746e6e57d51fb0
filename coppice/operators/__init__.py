"""DataFrame transformations that work on any keyed, labelled table."""
