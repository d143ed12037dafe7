"""Advisory analyses built on the models. They do not affect published metrics."""
