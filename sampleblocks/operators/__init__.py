"""DataFrame-to-DataFrame transformations. They take no paths, so they work with any table or storage backend."""
