"""The silver and gold models, and the build that tests and publishes them."""
