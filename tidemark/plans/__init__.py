"""Named jobs: each reads the landed tables under a root folder and returns its result DataFrame."""
