"""DataFrame transformations that turn explorer pages into data marts."""
