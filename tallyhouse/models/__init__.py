"""Business logic as DataFrame transformations. Models do not publish their output."""
