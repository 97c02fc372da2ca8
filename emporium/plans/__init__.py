"""The warehouse build and the queries built on it."""
