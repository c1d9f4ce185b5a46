"""DataFrame-to-DataFrame transformations that do not depend on table locations or the current time."""
