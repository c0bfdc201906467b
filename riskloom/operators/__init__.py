"""DataFrame transformations and the small fitted models that some of them produce."""
