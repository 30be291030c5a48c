"""DataFrame-to-DataFrame transformations that do not depend on file paths or the current time."""
