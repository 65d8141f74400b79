"""DataFrame -> DataFrame steps of the screen."""
