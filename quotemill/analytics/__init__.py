"""Reports over the stored data layers, implemented as DataFrame transformations."""
