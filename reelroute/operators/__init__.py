"""DataFrame transformations and model fitting, independent of paths and file formats."""
