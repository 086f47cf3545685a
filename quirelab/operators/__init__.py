"""DataFrame-to-DataFrame transformations. They take no paths and compose with ``DataFrame.transform``."""
