"""Reports and checks implemented as DataFrame transformations. ``fact`` is always the unified fact table."""
