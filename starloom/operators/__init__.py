"""DataFrame operators of a star-schema load: shaping, keys, lookups and loads."""
