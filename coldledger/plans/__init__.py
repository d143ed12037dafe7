"""Jobs that load a source and publish the models."""
