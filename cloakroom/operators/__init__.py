"""DataFrame transformations: the four rules and the ranking and join operators they build on."""
