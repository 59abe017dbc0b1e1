"""Reports and analyses implemented as DataFrame transformations on top of the core operators."""
